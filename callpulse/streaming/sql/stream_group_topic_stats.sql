-- uses: stats_by_group_topic
SELECT * FROM stats_by_group_topic

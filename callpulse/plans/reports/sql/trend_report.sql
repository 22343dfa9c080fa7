-- uses: topic_trend, topic_count_trend
SELECT * FROM topic_trend UNION ALL SELECT * FROM topic_count_trend

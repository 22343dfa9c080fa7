-- uses: detail_report, topic_trend_report, group_trend_report, group_topic_trend_report
WITH outputs(output_name) AS (
    VALUES ('detail_report'), ('topic_trend_report'), ('group_trend_report'), ('group_topic_trend_report')
), published(name, value) AS (
    SELECT 'detail_report', fs_stress_score FROM detail_report
    UNION ALL SELECT 'topic_trend_report', value FROM topic_trend_report
    UNION ALL SELECT 'group_trend_report', value FROM group_trend_report
    UNION ALL SELECT 'group_topic_trend_report', value FROM group_topic_trend_report
)
SELECT output_name, count(name) AS row_count,
       count(*) FILTER (NOT isnan(value)) AS value_count, sum(value) FILTER (NOT isnan(value)) AS value_sum
FROM outputs
LEFT JOIN published ON name = output_name
GROUP BY output_name

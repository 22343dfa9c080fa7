-- uses: standard_tags, stats_by_topic
WITH winners AS (
    SELECT calendar_year, calendar_quarter, calendar_year_quarter, topic_label AS topics,
           CASE WHEN NOT isnan(fs_stress_score) THEN fs_stress_score END AS score
    FROM standard_tags
    WHERE topic_score >= 0.9 OR isnan(topic_score)
    QUALIFY row_number() OVER (PARTITION BY topic_label, id, speaker, text, fs_stress_score ORDER BY preference) = 1
), cells AS (
    SELECT calendar_year, calendar_quarter, calendar_year_quarter, topics,
           avg(score) AS avg_fs_stress_score, stddev_samp(score) AS std_fs_stress_score, count(score) AS "count"
    FROM winners
    WHERE calendar_year IS NOT NULL AND calendar_quarter IS NOT NULL
    GROUP BY ALL
)
SELECT cells.*, coalesce(s."count", 0) AS single_topic_count
FROM cells
LEFT JOIN stats_by_topic s USING (calendar_year, calendar_quarter, calendar_year_quarter, topics)

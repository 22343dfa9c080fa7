-- uses: standard_tags
WITH winners AS (
    SELECT threshold, topic_label AS topics, CASE WHEN NOT isnan(fs_stress_score) THEN fs_stress_score END AS score
    FROM standard_tags, (SELECT unnest([0.0, 0.5, 0.7, 0.8, 0.9, 0.95, 1.0])::DOUBLE AS threshold)
    WHERE topic_score >= threshold OR isnan(topic_score)
    QUALIFY row_number() OVER (PARTITION BY threshold, id, speaker, text, fs_stress_score ORDER BY preference) = 1
)
SELECT threshold, topics, count(*) AS row_count,
       avg(score) AS avg_fs_stress_score, stddev_samp(score) AS std_fs_stress_score, count(score) AS "count"
FROM winners
GROUP BY ALL

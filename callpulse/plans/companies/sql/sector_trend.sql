-- uses: detail_scores, classified_days
SELECT sector, topic_family, calendar_year_quarter,
       avg(score) AS avg_fs_stress_score, stddev_samp(score) AS std_fs_stress_score, count(score) AS "count"
FROM detail_scores
JOIN topic_catalog ON topic = topics
LEFT JOIN classified_days USING (ticker, date)
GROUP BY ALL

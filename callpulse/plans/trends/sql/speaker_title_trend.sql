-- uses: detail_scores
SELECT nullif(trim(lower(title), ' '), '') AS title_key, label, calendar_year_quarter,
       avg(score) AS avg_fs_stress_score, stddev_samp(score) AS std_fs_stress_score, count(score) AS "count"
FROM detail_scores
WHERE quarter_no IS NOT NULL
GROUP BY ALL

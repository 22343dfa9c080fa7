-- uses: dated_scores
SELECT calendar_year, calendar_quarter, calendar_year_quarter, ticker,
       avg(score) AS avg_fs_stress_score, stddev_samp(score) AS std_fs_stress_score, count(score) AS "count"
FROM dated_scores
GROUP BY ALL

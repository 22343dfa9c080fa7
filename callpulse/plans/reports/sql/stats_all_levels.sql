-- uses: dated_scores
SELECT calendar_year, calendar_quarter, group_name, topics,
       avg(score) AS avg_fs_stress_score, stddev_samp(score) AS std_fs_stress_score, count(score) AS "count",
       count(DISTINCT ticker) AS ticker_count
FROM dated_scores
GROUP BY ROLLUP (calendar_year, calendar_quarter), CUBE (group_name, topics)
HAVING count(*) > 0

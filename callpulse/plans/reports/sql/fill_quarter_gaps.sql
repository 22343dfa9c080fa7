-- uses: dated_scores, dimension_grid
SELECT *
FROM (SELECT DISTINCT topics, calendar_year_quarter FROM dimension_grid)
LEFT JOIN (
    SELECT topics, calendar_year_quarter,
           avg(score) AS avg_fs_stress_score, stddev_samp(score) AS std_fs_stress_score, count(score) AS "count"
    FROM dated_scores
    GROUP BY ALL
) USING (topics, calendar_year_quarter)

-- uses: dated_scores, dimension_grid
SELECT *
FROM dimension_grid
LEFT JOIN (
    SELECT group_name, topics, calendar_year_quarter,
           avg(score) AS avg_fs_stress_score, stddev_samp(score) AS std_fs_stress_score, count(score) AS "count"
    FROM dated_scores
    GROUP BY ALL
) USING (group_name, topics, calendar_year_quarter)

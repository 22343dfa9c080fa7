-- Mean and count for every group and quarter.
-- uses: dated_scores, dimension_grid
SELECT *
FROM (SELECT DISTINCT group_name, calendar_year_quarter FROM dimension_grid)
LEFT JOIN (
    SELECT group_name, calendar_year_quarter, avg(score) AS avg_fs_stress_score, count(score) AS "count"
    FROM dated_scores
    GROUP BY ALL
) USING (group_name, calendar_year_quarter)

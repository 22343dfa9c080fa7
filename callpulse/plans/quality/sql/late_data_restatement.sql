-- uses: quarter_scores
SELECT group_name, calendar_year_quarter,
       count(*) FILTER (on_time) AS first_count, avg(score) FILTER (on_time) AS first_mean,
       count(*) AS final_count, avg(score) AS final_mean, final_mean - first_mean AS restatement
FROM (
    SELECT *, created_at < make_date((quarter_no + 1) // 4, (quarter_no + 1) % 4 * 3 + 1, 1) AS on_time
    FROM quarter_scores
)
GROUP BY group_name, calendar_year_quarter

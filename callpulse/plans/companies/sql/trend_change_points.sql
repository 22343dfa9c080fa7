-- uses: company_points
WITH splits AS (
    SELECT s.ticker, count(*)::INT AS point_count, s.calendar_year_quarter AS change_quarter,
           count(*) FILTER (p.quarter_no < s.quarter_no) AS earlier,
           avg(p.mean_score) FILTER (p.quarter_no < s.quarter_no) AS mean_before,
           avg(p.mean_score) FILTER (p.quarter_no >= s.quarter_no) AS mean_after,
           var_pop(p.mean_score) FILTER (p.quarter_no < s.quarter_no) * earlier
               + var_pop(p.mean_score) FILTER (p.quarter_no >= s.quarter_no) * (point_count - earlier) AS error
    FROM company_points s
    JOIN company_points p ON p.ticker = s.ticker
    GROUP BY s.ticker, s.calendar_year_quarter
    HAVING point_count >= 8 AND earlier BETWEEN 3 AND point_count - 3
)
SELECT ticker, point_count, change_quarter, mean_before, mean_after
FROM (SELECT * FROM splits QUALIFY error <= min(error) OVER (PARTITION BY ticker) + 1e-9)
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY change_quarter) = 1

-- uses: quarter_scores
WITH totals AS (
    SELECT group_name, calendar_year_quarter, quarter_no, count(*) AS n, avg(score) AS mean
    FROM quarter_scores
    GROUP BY ALL
)
SELECT later.group_name, later.calendar_year_quarter, s.ticker,
       count(*) FILTER (s.quarter_no = later.quarter_no) AS "count",
       count(*) FILTER (s.quarter_no = earlier.quarter_no) AS previous_count,
       sum((score - earlier.mean) / if(s.quarter_no = later.quarter_no, later.n, -earlier.n)) AS contribution
FROM totals later
JOIN totals earlier ON earlier.group_name = later.group_name AND earlier.quarter_no = later.quarter_no - 1
JOIN quarter_scores s ON s.group_name = later.group_name AND s.quarter_no IN (earlier.quarter_no, later.quarter_no)
GROUP BY ALL

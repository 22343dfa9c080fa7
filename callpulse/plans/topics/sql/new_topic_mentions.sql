-- uses: detail_scores
WITH cells AS (
    SELECT ticker, topics, calendar_year_quarter, quarter_no, count(*) AS row_count,
           avg(score) FILTER (isfinite(score)) AS mean_score
    FROM detail_scores
    WHERE quarter_no IS NOT NULL
    GROUP BY ALL
)
SELECT c.ticker, c.topics, c.calendar_year_quarter, c.row_count, c.mean_score,
       max(e.calendar_year_quarter) FILTER (e.topics = c.topics) AS last_mentioned
FROM cells c
JOIN cells e ON e.ticker = c.ticker AND e.quarter_no < c.quarter_no
WHERE c.row_count >= 2
GROUP BY ALL
HAVING bool_and(e.topics <> c.topics) FILTER (e.quarter_no >= c.quarter_no - 4)

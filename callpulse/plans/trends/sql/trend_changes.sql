-- uses: quarter_scores
WITH cells AS (
    SELECT group_name, topics, calendar_year_quarter, quarter_no, count(*) AS "count", avg(score) AS mean_score
    FROM quarter_scores
    GROUP BY ALL
)
SELECT c.* EXCLUDE (quarter_no), c.mean_score - q.mean_score AS qoq_change, c.mean_score - y.mean_score AS yoy_change
FROM cells c
LEFT JOIN cells q ON q.group_name = c.group_name AND q.topics = c.topics AND q.quarter_no = c.quarter_no - 1
LEFT JOIN cells y ON y.group_name = c.group_name AND y.topics = c.topics AND y.quarter_no = c.quarter_no - 4

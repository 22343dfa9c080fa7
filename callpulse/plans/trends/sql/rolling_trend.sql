-- uses: quarter_scores
WITH grid AS (
    SELECT group_name, topics, unnest(range(min(quarter_no), max(quarter_no) + 1)) AS n
    FROM quarter_scores
    GROUP BY group_name, topics
)
SELECT g.group_name, g.topics, printf('%04d Q%d', n // 4, n % 4 + 1) AS calendar_year_quarter,
       avg(score) AS avg_fs_stress_score, stddev_samp(score) AS std_fs_stress_score, count(score) AS "count",
       count(DISTINCT quarter_no)::INT AS quarters_with_data
FROM grid g
LEFT JOIN quarter_scores s ON s.group_name = g.group_name AND s.topics = g.topics AND quarter_no BETWEEN n - 3 AND n
GROUP BY g.group_name, g.topics, n

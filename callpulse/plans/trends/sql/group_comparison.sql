-- uses: detail_scores
WITH cells AS (
    SELECT topics, calendar_year, group_name, count(*) AS n, avg(score) AS mean,
           var_samp(score) / count(*) AS e, min(score) < max(score) AS varies
    FROM detail_scores
    WHERE isfinite(score) AND calendar_year IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT topics, calendar_year, a.group_name AS group_a, b.group_name AS group_b,
       a.n AS count_a, b.n AS count_b, a.mean AS mean_a, b.mean AS mean_b,
       CASE WHEN a.varies OR b.varies THEN (a.mean - b.mean) / sqrt(a.e + b.e) END AS t_statistic,
       CASE WHEN a.varies OR b.varies
            THEN pow(a.e + b.e, 2) / (a.e * a.e / (a.n - 1) + b.e * b.e / (b.n - 1)) END AS degrees_of_freedom
FROM cells a
JOIN cells b USING (topics, calendar_year)
WHERE a.group_name < b.group_name

-- uses: detail_scores
WITH taken AS (
    SELECT * FROM detail_scores WHERE year IS NOT NULL AND quarter IN ('Q1', 'Q2', 'Q3', 'Q4')
), grid AS (
    SELECT group_name, (n // 4) || ' Q' || (n % 4 + 1) AS fiscal_year_quarter
    FROM (SELECT DISTINCT group_name FROM taken),
         (SELECT unnest(range(min(year) * 4, max(year) * 4 + 4)) AS n FROM taken)
)
SELECT *
FROM grid
LEFT JOIN (
    SELECT group_name, year || ' ' || quarter AS fiscal_year_quarter,
           avg(score) AS avg_fs_stress_score, stddev_samp(score) AS std_fs_stress_score, count(score) AS "count"
    FROM taken
    GROUP BY ALL
) USING (group_name, fiscal_year_quarter)

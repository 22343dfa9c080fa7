-- uses: detail_scores
WITH cells AS (
    SELECT ticker, quarter_no,
           avg(score) AS avg_fs_stress_score, stddev_samp(score) AS std_fs_stress_score, count(score) AS "count"
    FROM detail_scores
    WHERE quarter_no IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT ticker, unnest(range(min(quarter_no) // 4 * 4, max(quarter_no) // 4 * 4 + 4)) AS quarter_no
    FROM cells
    GROUP BY ticker
)
SELECT ticker, printf('%04d Q%d', quarter_no // 4, quarter_no % 4 + 1) AS calendar_year_quarter,
       avg_fs_stress_score, std_fs_stress_score, "count"
FROM grid
LEFT JOIN cells USING (ticker, quarter_no)

-- uses: company_scores, classified_days
WITH own AS (
    SELECT ticker, industry, calendar_year_quarter, count(*) AS n, sum(score) AS total
    FROM company_scores
    JOIN classified_days USING (ticker, date)
    WHERE industry IS NOT NULL
    GROUP BY ALL
)
SELECT ticker, industry, calendar_year_quarter, n AS "count", total / n AS own_mean,
       count(*) OVER peers AS peer_count, sum(total) OVER peers / sum(n) OVER peers AS peer_mean,
       own_mean - peer_mean AS gap
FROM own
WINDOW peers AS (
    PARTITION BY industry, calendar_year_quarter
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)

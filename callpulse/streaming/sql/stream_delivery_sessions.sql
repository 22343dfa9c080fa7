WITH marked AS (
    SELECT ticker, id, created_at,
           created_at > lag(created_at) OVER (PARTITION BY ticker ORDER BY created_at) + INTERVAL 30 MINUTE AS opens
    FROM utterances
    WHERE ticker IS NOT NULL AND created_at IS NOT NULL
)
SELECT ticker, min(created_at) AS first_at, max(created_at) AS last_at,
       count(*) AS row_count, count(DISTINCT id) AS call_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ticker ORDER BY created_at) AS delivery FROM marked)
GROUP BY ticker, delivery

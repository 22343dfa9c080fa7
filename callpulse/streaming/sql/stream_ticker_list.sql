SELECT ticker, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date
FROM utterances
WHERE ticker IS NOT NULL
GROUP BY ticker

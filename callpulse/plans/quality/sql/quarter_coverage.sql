WITH quarters AS (
    SELECT (n // 4) || ' Q' || (n % 4 + 1) AS calendar_year_quarter
    FROM (SELECT unnest(range(min(calendar_year) * 4, max(calendar_year) * 4 + 4)) AS n FROM utterances)
)
SELECT q.calendar_year_quarter,
       count(u.calendar_year_quarter) AS row_count,
       count(DISTINCT id) AS call_count,
       count(DISTINCT ticker) AS ticker_count,
       count(*) FILTER (NOT isnan(fs_stress_score)) AS scored_rows,
       count(*) FILTER (len(topics) > 0) AS tagged_rows
FROM quarters q
LEFT JOIN utterances u ON u.calendar_year_quarter = q.calendar_year_quarter
GROUP BY ALL

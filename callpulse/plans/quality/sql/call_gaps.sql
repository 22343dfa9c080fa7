WITH heard AS (
    SELECT DISTINCT ticker, calendar_year_quarter[1:4]::INT * 4 + calendar_year_quarter[7]::INT - 1 AS quarter_no
    FROM utterances
    WHERE ticker IS NOT NULL AND regexp_full_match(calendar_year_quarter, '[0-9]{4} Q[1-4]')
), silent AS (
    SELECT ticker, unnest(range(min(quarter_no), max(quarter_no))) AS quarter_no FROM heard GROUP BY ticker
    EXCEPT SELECT * FROM heard
), stretches AS (
    SELECT ticker, printf('%04d Q%d', quarter_no // 4, quarter_no % 4 + 1) AS missing,
           quarter_no - row_number() OVER (PARTITION BY ticker ORDER BY quarter_no) AS stretch
    FROM silent
)
SELECT ticker, min(missing) AS first_missing, max(missing) AS last_missing, count(*)::INT AS quarter_count
FROM stretches
GROUP BY ticker, stretch

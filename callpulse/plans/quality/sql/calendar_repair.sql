WITH clues AS (
    SELECT *,
           upper(regexp_replace(calendar_year_quarter, '[^0-9A-Za-z]', '', 'g')) AS compact,
           CASE WHEN regexp_full_match(compact, '[0-9]{4}Q[1-4]') THEN compact[1:4] || ' ' || compact[5:6]
                WHEN regexp_full_match(compact, 'Q[1-4][0-9]{4}') THEN compact[3:6] || ' ' || compact[1:2]
           END AS by_key,
           CASE WHEN calendar_year BETWEEN 1000 AND 9999 AND calendar_quarter IN ('Q1', 'Q2', 'Q3', 'Q4')
                THEN calendar_year || ' ' || calendar_quarter END AS by_columns,
           CASE WHEN year(date) BETWEEN 1000 AND 9999 THEN year(date) || ' Q' || quarter(date) END AS by_date
    FROM utterances
)
SELECT id, sequence, date, calendar_year, calendar_quarter, calendar_year_quarter,
       CASE WHEN by_key = by_columns THEN by_key ELSE coalesce(by_date, by_key, by_columns) END AS repaired_quarter,
       CASE WHEN by_key = by_columns THEN 'key_and_columns'
            WHEN by_date IS NOT NULL THEN 'date'
            WHEN by_key IS NOT NULL THEN 'key'
            WHEN by_columns IS NOT NULL THEN 'columns' END AS repair_source
FROM clues
WHERE (calendar_year_quarter = by_columns) IS NOT TRUE

SELECT id, problem, count(*) AS row_count, min(sequence) AS first_sequence
FROM (
    SELECT id, sequence,
           CASE WHEN calendar_year IS NULL OR calendar_quarter IS NULL OR calendar_year_quarter IS NULL
                     THEN 'missing'
                WHEN NOT regexp_full_match(calendar_year_quarter, '[0-9]{4} Q[1-4]') THEN 'malformed'
                WHEN calendar_year_quarter <> calendar_year || ' ' || calendar_quarter THEN 'columns_disagree'
                WHEN calendar_year_quarter <> year(date) || ' Q' || quarter(date) THEN 'date_outside'
           END AS problem
    FROM utterances
)
WHERE problem IS NOT NULL
GROUP BY ALL

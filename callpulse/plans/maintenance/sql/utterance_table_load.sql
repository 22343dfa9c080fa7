SELECT outcome, CASE WHEN outcome = 'loaded' THEN calendar_year_quarter END AS calendar_year_quarter,
       count(*) AS row_count, count(DISTINCT id) AS call_count, coalesce(sum(len(topics)), 0)::BIGINT AS tag_count
FROM (
    SELECT *,
           CASE WHEN id IS NULL OR sequence IS NULL THEN 'no_key'
                WHEN ticker IS NULL THEN 'no_ticker'
                WHEN regexp_full_match(calendar_year_quarter, '[0-9]{4} Q[1-4]')
                 AND calendar_year_quarter = calendar_year || ' ' || calendar_quarter THEN 'loaded'
                ELSE 'bad_period' END AS outcome
    FROM utterances
)
GROUP BY 1, 2

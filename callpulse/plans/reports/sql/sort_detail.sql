SELECT * EXCLUDE (topics)
FROM utterances
ORDER BY calendar_year NULLS FIRST, calendar_quarter NULLS FIRST, id NULLS FIRST, sequence NULLS FIRST

SELECT id, sequence, date, calendar_year_quarter, year(date) || ' Q' || quarter(date) AS date_quarter
FROM utterances

SELECT * EXCLUDE (topics) FROM utterances WHERE calendar_year_quarter BETWEEN '2008 Q2' AND '2024 Q3'

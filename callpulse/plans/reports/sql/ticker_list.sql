SELECT DISTINCT ticker FROM utterances WHERE ticker IS NOT NULL

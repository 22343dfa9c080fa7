SELECT * EXCLUDE (topics) REPLACE (sequence::VARCHAR AS sequence, year::VARCHAR AS year) FROM utterances

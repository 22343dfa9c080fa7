-- uses: utterance_upsert
SELECT * FROM utterance_upsert

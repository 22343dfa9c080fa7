-- The labeled table with the accepted lines added, and then revised.
-- uses: decoded_lines
WITH delivered AS (
    SELECT unnest(json_transform(j, '{
        "id": "BIGINT", "sequence": "BIGINT", "ticker": "VARCHAR", "label": "VARCHAR", "date": "DATE",
        "quarter": "VARCHAR", "year": "INTEGER", "speaker": "VARCHAR", "title": "VARCHAR", "text": "VARCHAR",
        "fs_stress_score": "DOUBLE", "calendar_year": "INTEGER", "calendar_quarter": "VARCHAR",
        "calendar_year_quarter": "VARCHAR", "created_at": "TIMESTAMP",
        "topics": [{"label": "VARCHAR", "score": "DOUBLE"}]
    }'))
    FROM decoded_lines
    WHERE status = 'accepted'
), winners AS (
    SELECT *
    FROM utterance_revisions
    WHERE id IS NOT NULL AND sequence IS NOT NULL AND change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY id, sequence ORDER BY revised_at DESC, revision_id DESC) = 1
)
SELECT * FROM (FROM utterances UNION ALL BY NAME FROM delivered) ANTI JOIN winners USING (id, sequence)
UNION ALL BY NAME
SELECT * EXCLUDE (revision_id, change_kind, revised_at) FROM winners WHERE change_kind = 'upsert'

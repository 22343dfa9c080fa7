-- The labeled table after its revisions, tags included.
WITH winners AS (
    SELECT *
    FROM utterance_revisions
    WHERE id IS NOT NULL AND sequence IS NOT NULL AND change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY id, sequence ORDER BY revised_at DESC, revision_id DESC) = 1
)
SELECT *, NULL::BIGINT AS revision_id FROM utterances ANTI JOIN winners USING (id, sequence)
UNION ALL BY NAME
SELECT * EXCLUDE (change_kind, revised_at) FROM winners WHERE change_kind = 'upsert'

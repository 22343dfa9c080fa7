WITH rows AS (
    SELECT *, count(*) OVER (PARTITION BY id, sequence) AS holders FROM utterances WHERE id IS NOT NULL
)
SELECT id, count(*) AS row_count,
       count(*) - count(DISTINCT (speaker, text, fs_stress_score)) AS surplus_rows,
       count(*) FILTER (sequence IS NULL) AS unplaced_rows,
       count(DISTINCT sequence) FILTER (holders > 1) AS doubled_positions,
       coalesce(max(sequence) - min(sequence) + 1 - count(DISTINCT sequence), 0) AS missing_positions,
       count(DISTINCT ticker) AS ticker_count
FROM rows
GROUP BY id

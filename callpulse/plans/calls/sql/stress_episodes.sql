WITH high AS (
    SELECT id, sequence, max(fs_stress_score) AS score,
           sequence - row_number() OVER (PARTITION BY id ORDER BY sequence) AS run
    FROM utterances
    WHERE id IS NOT NULL AND sequence IS NOT NULL AND isfinite(fs_stress_score)
    GROUP BY id, sequence
    HAVING score >= 3.0
)
SELECT id, min(sequence) AS first_sequence, max(sequence) AS last_sequence, count(*) AS position_count,
       avg(score) AS mean_score, max(score) AS peak_score
FROM high
GROUP BY id, run
HAVING count(*) >= 3

WITH placed AS (
    SELECT label, CASE WHEN NOT isnan(fs_stress_score) THEN fs_stress_score END AS score,
           (sequence - min(sequence) OVER whole) * 10
               // (max(sequence) OVER whole - min(sequence) OVER whole + 1) AS part
    FROM utterances
    WHERE id IS NOT NULL AND sequence IS NOT NULL
    WINDOW whole AS (PARTITION BY id)
    QUALIFY row_number() OVER (
        PARTITION BY id, speaker, text, fs_stress_score ORDER BY sequence, ticker NULLS FIRST, label NULLS FIRST
    ) = 1
)
SELECT label, (part + 1)::INT AS call_part,
       avg(score) AS avg_fs_stress_score, stddev_samp(score) AS std_fs_stress_score, count(score) AS "count"
FROM placed
GROUP BY ALL

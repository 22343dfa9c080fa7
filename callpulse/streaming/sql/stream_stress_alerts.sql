SELECT id, ticker, list(seen_at ORDER BY seen_at)[3] AS alerted_at,
       count(*) AS passage_count, max(fs_stress_score) AS peak_score
FROM (
    SELECT id, ticker, fs_stress_score, min(created_at) AS seen_at
    FROM utterances
    WHERE ticker IN (SELECT ticker FROM group_members) AND id IS NOT NULL AND created_at IS NOT NULL
      AND isfinite(fs_stress_score) AND fs_stress_score >= 3.5
    GROUP BY id, ticker, speaker, text, fs_stress_score
)
GROUP BY id, ticker
HAVING count(*) >= 3

-- uses: distinct_passages
WITH rows AS (
    SELECT *, max(score) OVER (PARTITION BY id) AS peak
    FROM (SELECT *, CASE WHEN isfinite(fs_stress_score) THEN fs_stress_score END AS score FROM distinct_passages)
    WHERE id IS NOT NULL
)
SELECT id, min(ticker) AS ticker, min(date) AS date, count(*) AS passage_count,
       count(DISTINCT speaker) AS speaker_count, avg(score) AS mean_score, max(score) AS peak_score,
       min(sequence) FILTER (score = peak) AS peak_sequence,
       avg(score) FILTER (label = 'presentation') AS presentation_mean,
       avg(score) FILTER (label = 'answer') AS answer_mean
FROM rows
GROUP BY id

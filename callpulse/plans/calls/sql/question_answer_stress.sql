-- uses: distinct_passages
WITH questions AS (
    SELECT id, sequence, first(speaker ORDER BY speaker NULLS FIRST) AS questioner
    FROM distinct_passages
    WHERE label = 'question' AND id IS NOT NULL AND sequence IS NOT NULL
    GROUP BY ALL
), answers AS (
    SELECT id, sequence, fs_stress_score AS score
    FROM distinct_passages
    WHERE label = 'answer' AND isfinite(fs_stress_score) AND id IS NOT NULL AND sequence IS NOT NULL
)
SELECT questioner, count(DISTINCT q.id) AS call_count, count(DISTINCT (q.id, q.sequence)) AS question_count,
       count(*) AS answer_count, avg(score) AS mean_answer_score, max(score) AS max_answer_score
FROM answers a
ASOF JOIN questions q ON q.id = a.id AND a.sequence > q.sequence
GROUP BY questioner
HAVING count(questioner) > 0

-- uses: detail_scores
WITH taken AS (
    SELECT topics, text, score, avg(score) OVER (PARTITION BY topics) AS topic_mean
    FROM detail_scores
    WHERE isfinite(score)
), usage AS (
    SELECT topics, word, count(*) AS passage_count, avg(score) AS mean_score,
           (avg(score) - first(topic_mean)) * sqrt(count(*)) AS excess
    FROM (SELECT *, unnest(list_distinct(regexp_extract_all(lower(text), '\p{L}+'))) AS word FROM taken)
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT topics, word, row_number() OVER (PARTITION BY topics ORDER BY excess DESC, word)::INT AS place,
       passage_count, mean_score, excess
FROM usage
QUALIFY place <= 20

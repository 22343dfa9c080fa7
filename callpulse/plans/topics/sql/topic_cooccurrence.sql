-- uses: all_tags
WITH mentions AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY id, speaker, text, fs_stress_score) AS passage,
           topic_label AS topic, CASE WHEN isfinite(fs_stress_score) THEN fs_stress_score END AS score
    FROM all_tags
    WHERE (topic_score >= 0.9 OR isnan(topic_score)) AND topic_label IN (SELECT topic FROM topic_catalog)
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY topic) AS own, max(passage) OVER () AS passages FROM mentions
)
SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS passage_count,
       count(*) * first(a.passages) / first(a.own * b.own) AS lift, avg(a.score) AS mean_score
FROM counted a
JOIN counted b ON a.passage = b.passage AND a.topic < b.topic
GROUP BY ALL

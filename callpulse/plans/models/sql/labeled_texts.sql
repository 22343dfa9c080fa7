-- The rows of the topic tagger without its predictions.
-- uses: all_tags
SELECT id, text, known_topic,
       CASE WHEN known_topic IS NULL THEN 'unlabeled' WHEN last_year >= 2021 THEN 'test' ELSE 'train' END AS data_split
FROM (SELECT id, text, max(calendar_year) AS last_year FROM utterances GROUP BY ALL)
LEFT JOIN (
    SELECT id, text, first(topic_label ORDER BY topic_score DESC, topic_label) AS known_topic
    FROM all_tags
    WHERE topic_score BETWEEN 0.9 AND 1 AND topic_label IN (SELECT topic FROM topic_catalog)
    GROUP BY ALL
) USING (id, text)
WHERE id IS NOT NULL AND text IS NOT NULL

-- uses: all_tags
WITH labels AS (
    SELECT topic_label, count(*) AS tag_count,
           count(*) FILTER (topic_score >= 0.9 OR isnan(topic_score)) AS confident_tags,
           regexp_replace(lower(topic_label), '[^\p{L}\p{N}]', '', 'g') AS written
    FROM all_tags
    WHERE topic_label NOT IN (SELECT topic FROM topic_catalog)
    GROUP BY topic_label
), known AS (
    SELECT topic, regexp_replace(lower(topic), '[^\p{L}\p{N}]', '', 'g') AS meant FROM topic_catalog
)
SELECT topic_label, tag_count, confident_tags, topic AS suggested_topic,
       levenshtein(written, meant)::INT AS edit_distance
FROM labels
LEFT JOIN known ON levenshtein(written, meant) <= least(2, length(meant) / 4)
QUALIFY row_number() OVER (PARTITION BY topic_label ORDER BY edit_distance, topic) = 1

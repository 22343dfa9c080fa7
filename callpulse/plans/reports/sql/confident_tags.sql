-- The confident tags of the selected topics, over all companies and quarters.
-- uses: all_tags
SELECT *
FROM all_tags
WHERE (topic_score >= 0.9 OR isnan(topic_score))
  AND topic_label IN (SELECT topic FROM topic_catalog WHERE selected)

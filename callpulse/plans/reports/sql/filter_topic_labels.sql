-- uses: explode_topics
SELECT * FROM explode_topics WHERE topic_label IN (SELECT topic FROM topic_catalog WHERE selected)

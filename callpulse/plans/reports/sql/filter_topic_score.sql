-- uses: explode_topics
SELECT * FROM explode_topics WHERE topic_score >= 0.9 OR isnan(topic_score)

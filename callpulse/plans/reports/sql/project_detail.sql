-- uses: confident_tags
SELECT * EXCLUDE (topic_label, topic_score), topic_label AS topics FROM confident_tags

-- uses: all_tags
SELECT id, sequence, topic_label, topic_score FROM all_tags

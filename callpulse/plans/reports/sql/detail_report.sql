-- uses: standard_tags
SELECT * EXCLUDE (topic_label, topic_score, group_name, preference), topic_label AS topics, group_name
FROM standard_tags
WHERE topic_score >= 0.9 OR isnan(topic_score)
QUALIFY row_number() OVER (PARTITION BY id, speaker, text, fs_stress_score ORDER BY preference) = 1

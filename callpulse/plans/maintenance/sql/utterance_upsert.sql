-- uses: merged_utterances
SELECT * EXCLUDE (topics, revision_id), len(topics)::INT AS tag_count, revision_id FROM merged_utterances

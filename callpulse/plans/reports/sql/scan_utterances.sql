SELECT * EXCLUDE (topics), len(topics)::INT AS tag_count FROM utterances

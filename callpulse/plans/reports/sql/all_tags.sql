-- Every tag beside the scalar columns of its row.
SELECT * EXCLUDE (tag), tag.label AS topic_label, tag.score AS topic_score
FROM (SELECT * EXCLUDE (topics), unnest(topics) AS tag FROM utterances)

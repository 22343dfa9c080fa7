WITH tags AS (
    SELECT row_no, unnest(topics) AS tag FROM (SELECT row_number() OVER () AS row_no, topics FROM utterances)
), per_row AS (
    SELECT row_no, tag.label AS label, count(*) AS tags,
           count(*) FILTER (tag.score IS NULL) AS unscored,
           count(*) FILTER (isnan(tag.score) OR tag.score < 0 OR tag.score > 1) AS bad,
           count(*) FILTER (tag.score BETWEEN 0.9 AND 1) AS confident
    FROM tags
    GROUP BY ALL
)
SELECT coalesce(label, topic) AS topic_label, topic IS NOT NULL AS known,
       coalesce(sum(tags), 0)::BIGINT AS tag_count,
       coalesce(sum(unscored), 0)::BIGINT AS null_scores,
       coalesce(sum(bad), 0)::BIGINT AS bad_scores,
       coalesce(sum(confident), 0)::BIGINT AS confident_tags,
       count(*) FILTER (tags > 1) AS repeated_in_rows
FROM per_row
FULL JOIN topic_catalog ON topic = label
GROUP BY ALL

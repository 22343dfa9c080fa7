-- The figures that approx_topic_reach estimates.
SELECT tag.label AS topic, calendar_year, count(DISTINCT id) AS call_count,
       count(DISTINCT ticker) AS ticker_count, count(DISTINCT speaker) AS speaker_count
FROM (SELECT *, unnest(topics) AS tag FROM utterances)
WHERE calendar_year IS NOT NULL AND tag.score >= 0.9 AND tag.label IN (SELECT topic FROM topic_catalog)
GROUP BY GROUPING SETS ((tag.label, calendar_year), (tag.label))

-- uses: all_tags, request_validation, request_groups
WITH members AS (
    SELECT *
    FROM (SELECT request_id, group_no, entry.name AS group_name, unnest(entry.tickers) AS ticker FROM request_groups)
    QUALIFY row_number() OVER (PARTITION BY request_id, ticker ORDER BY group_no DESC) = 1
)
SELECT m.request_id, t.* EXCLUDE (topic_label, topic_score), topic_label AS topics, m.group_name
FROM all_tags t
JOIN members m ON m.ticker = t.ticker
JOIN request_validation v ON v.request_id = m.request_id
JOIN saved_requests r ON r.request_id = m.request_id
WHERE calendar_year_quarter BETWEEN v.start_key AND v.end_key
  AND (topic_score >= v.threshold OR isnan(topic_score))
  AND list_contains(r.topics, topic_label)
QUALIFY row_number() OVER (
    PARTITION BY m.request_id, id, speaker, text, fs_stress_score
    ORDER BY sequence NULLS FIRST, topic_score DESC, topic_label, t.ticker, label NULLS FIRST, date NULLS FIRST,
             quarter NULLS FIRST, year NULLS FIRST, title NULLS FIRST, calendar_year NULLS FIRST,
             calendar_quarter NULLS FIRST, calendar_year_quarter, created_at NULLS FIRST
) = 1

-- uses: request_groups, request_detail_batch
SELECT *
FROM (
    SELECT request_id, 'topic' AS kind, unnest(topics) AS selection
    FROM saved_requests
    WHERE request_id IN (SELECT request_id FROM request_groups)
    UNION SELECT request_id, 'ticker', unnest(entry.tickers) FROM request_groups
    UNION SELECT request_id, 'group', entry.name FROM request_groups
)
WHERE selection IS NOT NULL
EXCEPT (
    SELECT request_id, 'topic', topics FROM request_detail_batch
    UNION SELECT request_id, 'ticker', ticker FROM request_detail_batch
    UNION SELECT request_id, 'group', group_name FROM request_detail_batch
)

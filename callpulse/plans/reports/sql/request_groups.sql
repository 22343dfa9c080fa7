-- The groups of the answerable requests, numbered in the order of their definition.
-- uses: request_validation
SELECT request_id, unnest(ticker_groups) AS entry, generate_subscripts(ticker_groups, 1) AS group_no
FROM saved_requests
WHERE request_id IN (SELECT request_id FROM request_validation WHERE problem IS NULL)

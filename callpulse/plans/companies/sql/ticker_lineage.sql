WITH RECURSIVE changes AS (
    SELECT * FROM ticker_changes WHERE new_ticker <> old_ticker
), successors AS (
    SELECT old_ticker, first(new_ticker ORDER BY changed_on DESC NULLS LAST, new_ticker DESC) AS successor
    FROM changes
    GROUP BY old_ticker
), walks AS (
    SELECT [ticker] AS path FROM (SELECT old_ticker AS ticker FROM changes UNION SELECT new_ticker FROM changes)
    UNION ALL
    SELECT list_append(path, successor)
    FROM walks
    JOIN successors ON old_ticker = path[-1]
    WHERE NOT list_contains(path, successor)
)
SELECT path[1] AS ticker,
       if(successor IS NULL, path[-1], list_min(path[list_position(path, successor):])) AS current_ticker,
       CASE WHEN successor IS NULL THEN len(path)::INT - 1 END AS hops
FROM walks
LEFT JOIN successors ON old_ticker = path[-1]
WHERE successor IS NULL OR list_contains(path, successor)

WITH RECURSIVE coverage AS (
    SELECT DISTINCT ticker, speaker FROM utterances WHERE label = 'question'
), links AS (
    SELECT a.ticker, b.ticker AS peer
    FROM coverage a
    JOIN coverage b ON a.speaker = b.speaker AND a.ticker <> b.ticker
    GROUP BY ALL
    HAVING count(*) >= 3
), reached AS (
    SELECT DISTINCT ticker, ticker AS other FROM utterances WHERE ticker IS NOT NULL
    UNION
    SELECT r.ticker, l.peer FROM reached r JOIN links l ON l.ticker = r.other
)
SELECT ticker, min(other) AS peer_group, count(*) AS group_size,
       (SELECT count(*) FROM links l WHERE l.ticker = r.ticker) AS link_count
FROM reached r
GROUP BY ticker

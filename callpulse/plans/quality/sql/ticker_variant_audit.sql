-- uses: group_membership
WITH unlisted AS (
    SELECT ticker, count(*) AS row_count, count(DISTINCT id) AS call_count,
           nullif(upper(regexp_replace(ticker, '[\s\p{Z}]', '', 'g')), '') AS plain
    FROM utterances
    WHERE ticker NOT IN (SELECT ticker FROM group_members)
    GROUP BY ticker
)
SELECT u.ticker, m.ticker AS listed_ticker, m.group_name, row_count, call_count
FROM unlisted u
JOIN group_membership m ON plain = upper(regexp_replace(m.ticker, '[\s\p{Z}]', '', 'g'))
QUALIFY row_number() OVER (PARTITION BY u.ticker ORDER BY m.ticker) = 1

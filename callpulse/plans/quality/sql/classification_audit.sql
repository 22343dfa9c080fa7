WITH periods AS (
    SELECT ticker, coalesce(valid_from, '-infinity'::DATE) AS opens, coalesce(valid_to, 'infinity'::DATE) AS closes
    FROM (SELECT DISTINCT * FROM companies)
), counted AS (
    SELECT *, (SELECT count(*) FROM periods p WHERE p.ticker = b.ticker AND opens <= day AND day < closes) AS covering
    FROM (SELECT DISTINCT ticker, unnest([opens, closes]) AS day FROM periods) b
), changes AS (
    SELECT * FROM counted QUALIFY covering <> lag(covering, 1, 0) OVER (PARTITION BY ticker ORDER BY day)
)
SELECT ticker, CASE WHEN covering = 0 THEN 'gap' ELSE 'overlap' END AS problem,
       nullif(day, '-infinity'::DATE) AS valid_from,
       nullif(lead(day) OVER (PARTITION BY ticker ORDER BY day), 'infinity'::DATE) AS valid_to,
       covering AS period_count
FROM changes
QUALIFY covering > 1 OR (covering = 0 AND valid_to IS NOT NULL)

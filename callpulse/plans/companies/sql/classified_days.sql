-- The classification of each ticker on each day with a call.
SELECT d.ticker, d.date, c.sector, c.industry
FROM (SELECT DISTINCT ticker, date FROM utterances WHERE date IS NOT NULL) d
JOIN companies c ON c.ticker = d.ticker
WHERE (valid_from IS NULL OR valid_from <= d.date) AND (valid_to IS NULL OR d.date < valid_to)
QUALIFY row_number() OVER (
    PARTITION BY d.ticker, d.date
    ORDER BY valid_from DESC NULLS LAST, sector DESC NULLS LAST, industry DESC NULLS LAST
) = 1

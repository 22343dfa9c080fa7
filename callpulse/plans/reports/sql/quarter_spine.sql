-- uses: year_bounds
SELECT (n // 4) || ' Q' || (n % 4 + 1) AS calendar_year_quarter
FROM (SELECT unnest(range(first_year * 4, last_year * 4 + 4)) AS n FROM year_bounds)

-- uses: company_points
WITH centred AS (
    SELECT *, quarter_no - avg(quarter_no) OVER season AS dt, mean_score - avg(mean_score) OVER season AS dy
    FROM company_points
    WINDOW season AS (PARTITION BY ticker, quarter_no % 4)
), fits AS (
    SELECT ticker, count(*)::INT AS point_count, sum(dt * dy) / sum(dt * dt) AS slope,
           unnest(range(max(quarter_no) + 1, max(quarter_no) + 5)) AS n
    FROM centred
    GROUP BY ticker
    HAVING count(*) >= 12 AND count(DISTINCT quarter_no % 4) = 4
)
SELECT f.ticker, printf('%04d Q%d', n // 4, n % 4 + 1) AS calendar_year_quarter, point_count, slope,
       avg(mean_score + slope * (n - quarter_no)) AS forecast
FROM fits f
JOIN company_points p ON p.ticker = f.ticker AND quarter_no % 4 = n % 4
GROUP BY f.ticker, n, point_count, slope

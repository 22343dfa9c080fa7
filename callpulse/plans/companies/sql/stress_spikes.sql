-- uses: company_points
SELECT p.ticker, p.calendar_year_quarter, p."count", p.mean_score, count(*)::INT AS baseline_quarters,
       avg(b.mean_score) AS baseline_mean, stddev_samp(b.mean_score) AS baseline_std,
       (p.mean_score - baseline_mean) / baseline_std AS z_score
FROM company_points p
JOIN company_points b ON b.ticker = p.ticker AND p.quarter_no - b.quarter_no BETWEEN 1 AND 8
WHERE p."count" >= 5 AND b."count" >= 5
GROUP BY p.ticker, p.calendar_year_quarter, p."count", p.mean_score
HAVING count(*) >= 4 AND min(b.mean_score) < max(b.mean_score) AND z_score >= 3

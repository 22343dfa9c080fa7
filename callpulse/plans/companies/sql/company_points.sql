-- Each company's mean score per quarter.
-- uses: company_scores
SELECT ticker, calendar_year_quarter, quarter_no, count(*) AS "count", avg(score) AS mean_score
FROM company_scores
GROUP BY ALL

-- uses: quarter_scores
SELECT topics, calendar_year_quarter, count(*) AS "count",
       quantile_cont(score, 0.25) AS p25, quantile_cont(score, 0.5) AS p50,
       quantile_cont(score, 0.75) AS p75, quantile_cont(score, 0.9) AS p90
FROM quarter_scores
GROUP BY ALL

-- uses: company_scores, ticker_lineage
SELECT coalesce(l.current_ticker, ticker) AS current_ticker, calendar_year_quarter,
       count(DISTINCT ticker) AS ticker_count,
       avg(score) AS avg_fs_stress_score, stddev_samp(score) AS std_fs_stress_score, count(*) AS "count"
FROM company_scores
LEFT JOIN ticker_lineage l USING (ticker)
GROUP BY ALL

-- uses: detail_scores
WITH latest AS (
    SELECT ticker, first(sector ORDER BY valid_from DESC NULLS LAST, sector DESC) AS sector
    FROM companies
    WHERE sector IS NOT NULL
    GROUP BY ticker
)
SELECT sector AS group_name, topics, calendar_year_quarter,
       avg(score) AS avg_fs_stress_score, stddev_samp(score) AS std_fs_stress_score, count(score) AS "count"
FROM detail_scores
JOIN latest USING (ticker)
WHERE quarter_no IS NOT NULL
GROUP BY sector, topics, calendar_year_quarter

-- The distinct passages that can enter a company's series.
-- uses: distinct_passages
SELECT ticker, date, calendar_year_quarter, fs_stress_score AS score,
       try_cast(calendar_year_quarter[1:4] AS INT) * 4 + try_cast(calendar_year_quarter[7] AS INT) - 1 AS quarter_no
FROM distinct_passages
WHERE ticker IS NOT NULL AND isfinite(fs_stress_score)
  AND regexp_full_match(calendar_year_quarter, '[0-9]{4} Q[1-4]')

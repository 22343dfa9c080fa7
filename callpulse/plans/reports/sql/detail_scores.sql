-- The detail table with `score`, which is null for NaN, and the number of a well-formed quarter.
-- uses: detail_report
SELECT *,
       CASE WHEN NOT isnan(fs_stress_score) THEN fs_stress_score END AS score,
       CASE WHEN regexp_full_match(calendar_year_quarter, '[0-9]{4} Q[1-4]')
            THEN calendar_year_quarter[1:4]::INT * 4 + calendar_year_quarter[7]::INT - 1 END AS quarter_no
FROM detail_report

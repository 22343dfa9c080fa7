-- uses: fill_quarter_gaps
SELECT topics, topics || ' Score STD' AS series, calendar_year_quarter, 'STD' AS measure,
       std_fs_stress_score AS value
FROM fill_quarter_gaps

-- uses: dense_panel
SELECT group_name, topics, group_name || ' - ' || topics || ' Score STD' AS series, calendar_year_quarter,
       'STD' AS measure, std_fs_stress_score AS value
FROM dense_panel

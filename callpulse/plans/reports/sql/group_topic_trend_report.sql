-- uses: dense_panel
SELECT group_name, topics, group_name || ' - ' || topics || ' Score AVG' AS series, calendar_year_quarter,
       'AVG' AS measure, avg_fs_stress_score AS value
FROM dense_panel

-- uses: group_panel
SELECT group_name, group_name || ' - AVG' AS series, calendar_year_quarter, 'AVG' AS measure,
       avg_fs_stress_score AS value
FROM group_panel

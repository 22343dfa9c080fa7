-- uses: dense_panel
SELECT group_name, topics, calendar_year_quarter, 'STD' AS measure, std_fs_stress_score AS value
FROM dense_panel
WHERE group_name = 'Defensive' AND topics = 'Guidance | Outlook'

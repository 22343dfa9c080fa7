-- uses: group_panel
SELECT group_name, group_name || ' - count' AS series, calendar_year_quarter, 'count' AS measure,
       "count"::DOUBLE AS value
FROM group_panel

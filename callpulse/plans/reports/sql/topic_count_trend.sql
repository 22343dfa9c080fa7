-- uses: fill_quarter_gaps
SELECT topics, topics || ' Count' AS series, calendar_year_quarter, 'count' AS measure, "count"::DOUBLE AS value
FROM fill_quarter_gaps

-- uses: fill_quarter_gaps, topic_count_trend
SELECT topics, topics || ' Score AVG' AS series, calendar_year_quarter, 'AVG' AS measure,
       avg_fs_stress_score AS value
FROM fill_quarter_gaps
UNION ALL
SELECT * FROM topic_count_trend

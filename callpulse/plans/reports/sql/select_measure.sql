-- uses: dated_scores
SELECT group_name, calendar_year_quarter, 'STD' AS measure, stddev_samp(score) AS value
FROM dated_scores
GROUP BY group_name, calendar_year_quarter

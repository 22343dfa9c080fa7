-- uses: detail_report
SELECT topics, (row_number() OVER (ORDER BY topics) - 1)::INT AS topic_no, (topic_no % 6)::INT AS slot
FROM (SELECT DISTINCT topics FROM detail_report)

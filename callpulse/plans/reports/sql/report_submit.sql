-- uses: detail_export, topic_trend_report
SELECT 'detail' AS report_part, * FROM detail_export
UNION ALL BY NAME
SELECT 'trend' AS report_part, * FROM topic_trend_report

-- uses: detail_report
SELECT DISTINCT group_name FROM detail_report

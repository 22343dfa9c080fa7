-- uses: detail_report
SELECT * FROM detail_report

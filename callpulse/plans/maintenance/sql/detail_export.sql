-- uses: detail_report
SELECT * REPLACE (sequence::VARCHAR AS sequence, year::VARCHAR AS year) FROM detail_report

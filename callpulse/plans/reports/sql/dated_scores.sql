-- The detail rows that enter statistics.
-- uses: detail_scores
SELECT * FROM detail_scores WHERE calendar_year IS NOT NULL AND calendar_quarter IS NOT NULL

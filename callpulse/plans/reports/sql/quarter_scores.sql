-- The detail rows with a finite score in a well-formed quarter.
-- uses: detail_scores
SELECT * FROM detail_scores WHERE isfinite(score) AND quarter_no IS NOT NULL

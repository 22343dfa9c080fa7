-- uses: dated_scores
SELECT min(calendar_year) AS first_year, max(calendar_year) AS last_year FROM dated_scores

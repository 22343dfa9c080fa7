-- uses: dated_scores, quarter_spine
SELECT *
FROM (SELECT DISTINCT group_name FROM dated_scores), (SELECT DISTINCT topics FROM dated_scores), quarter_spine

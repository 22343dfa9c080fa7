-- uses: detail_scores
SELECT ticker, topics, calendar_year_quarter, count(*) AS row_count, count(score) AS "count",
       coalesce(sum(score), 0) AS score_sum, coalesce(sum(score * score), 0) AS score_square_sum
FROM detail_scores
WHERE quarter_no IS NOT NULL
GROUP BY ALL

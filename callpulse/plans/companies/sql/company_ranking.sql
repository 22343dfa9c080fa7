-- uses: quarter_scores
SELECT *,
       rank() OVER (PARTITION BY calendar_year_quarter ORDER BY mean_score DESC)::INT AS overall_rank,
       rank() OVER (PARTITION BY calendar_year_quarter, group_name ORDER BY mean_score DESC)::INT AS group_rank,
       (rank() OVER (PARTITION BY calendar_year_quarter ORDER BY mean_score) - 1)
           / count(*) OVER (PARTITION BY calendar_year_quarter) AS share_below
FROM (
    SELECT ticker, calendar_year_quarter, group_name, count(*) AS "count", sum(score) / count(*) AS mean_score
    FROM quarter_scores
    GROUP BY ALL
    HAVING count(*) >= 5
)

-- uses: detail_scores
SELECT *, group_share / overall_share AS emphasis
FROM (
    SELECT group_name, topics, calendar_year_quarter, count(*) AS row_count,
           count(*) / sum(count(*)) OVER (PARTITION BY group_name, calendar_year_quarter) AS group_share,
           sum(count(*)) OVER (PARTITION BY topics, calendar_year_quarter)
               / sum(count(*)) OVER (PARTITION BY calendar_year_quarter) AS overall_share
    FROM detail_scores
    WHERE quarter_no IS NOT NULL
    GROUP BY group_name, topics, calendar_year_quarter
)

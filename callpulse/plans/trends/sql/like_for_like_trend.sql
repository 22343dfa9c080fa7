-- uses: quarter_scores
WITH means AS (
    SELECT group_name, ticker, calendar_year_quarter, quarter_no, avg(score) AS mean FROM quarter_scores GROUP BY ALL
), changes AS (
    SELECT later.group_name, later.calendar_year_quarter, count(*) AS ticker_count,
           count(earlier.mean) AS matched_count, avg(later.mean - earlier.mean) AS mean_change
    FROM means later
    LEFT JOIN means earlier ON earlier.ticker = later.ticker AND earlier.quarter_no = later.quarter_no - 1
    GROUP BY ALL
)
SELECT *, coalesce(sum(mean_change) OVER (PARTITION BY group_name ORDER BY calendar_year_quarter), 0) AS total_change
FROM changes

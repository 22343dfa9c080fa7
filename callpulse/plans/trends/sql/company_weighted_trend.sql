-- uses: quarter_scores
SELECT group_name, calendar_year_quarter, count(*) AS ticker_count, sum(total) / sum(n) AS pooled_mean,
       avg(total / n) AS equal_weight_mean, first(ticker ORDER BY n DESC, ticker) AS top_ticker,
       max(n) / sum(n) AS top_share
FROM (
    SELECT group_name, calendar_year_quarter, ticker, count(*) AS n, sum(score) AS total
    FROM quarter_scores
    GROUP BY ALL
)
GROUP BY ALL

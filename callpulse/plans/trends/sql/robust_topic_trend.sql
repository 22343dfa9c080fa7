-- The sum of clipped distances is evaluated at every bend and interpolated between the bends around its zero.
-- uses: quarter_scores
WITH bends AS (
    SELECT topics, calendar_year_quarter, level, sum(least(1, greatest(-1, score - level))) AS pull
    FROM (SELECT DISTINCT topics, calendar_year_quarter, unnest([score - 1, score + 1]) AS level FROM quarter_scores)
    JOIN quarter_scores USING (topics, calendar_year_quarter)
    GROUP BY ALL
), around AS (
    SELECT topics, calendar_year_quarter,
           (min(level) FILTER (abs(pull) < 1e-12) + max(level) FILTER (abs(pull) < 1e-12)) / 2 AS at_zero,
           max(level) FILTER (pull > 0) AS below, min(pull) FILTER (pull > 0) AS pull_below,
           min(level) FILTER (pull < 0) AS above, max(pull) FILTER (pull < 0) AS pull_above
    FROM bends
    GROUP BY ALL
)
SELECT topics, calendar_year_quarter, "count", mean_score,
       coalesce(at_zero, below + (above - below) * pull_below / (pull_below - pull_above)) AS robust_mean
FROM (
    SELECT topics, calendar_year_quarter, count(*) AS "count", avg(score) AS mean_score FROM quarter_scores GROUP BY ALL
)
JOIN around USING (topics, calendar_year_quarter)

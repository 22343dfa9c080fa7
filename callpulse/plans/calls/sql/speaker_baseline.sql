-- uses: distinct_passages
WITH scores AS (
    SELECT ticker, speaker, id, date, fs_stress_score AS score,
           count(*) OVER history AS n, avg(score) OVER history AS mean, stddev_samp(score) OVER history AS std,
           min(score) OVER history < max(score) OVER history AS varies
    FROM distinct_passages
    WHERE label IN ('presentation', 'answer') AND isfinite(fs_stress_score)
      AND ticker IS NOT NULL AND speaker IS NOT NULL AND id IS NOT NULL AND date IS NOT NULL
    WINDOW history AS (
        PARTITION BY ticker, speaker ORDER BY date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT ticker, speaker, id, date, count(*) AS "count", avg(score) AS mean_score,
       first(n) AS prior_count, first(mean) AS prior_mean, first(std) AS prior_std,
       CASE WHEN first(varies) THEN (mean_score - prior_mean) / prior_std END AS z_score
FROM scores
GROUP BY ticker, speaker, id, date

-- uses: distinct_passages
WITH bands AS (
    SELECT calendar_year_quarter, calendar_year_quarter[1:4]::INT * 4 + calendar_year_quarter[7]::INT AS quarter_no,
           least(greatest(floor(fs_stress_score * 2), 0), 10) AS band, count(*) AS passages
    FROM distinct_passages
    WHERE isfinite(fs_stress_score) AND regexp_full_match(calendar_year_quarter, '[0-9]{4} Q[1-4]')
    GROUP BY ALL
), compared AS (
    SELECT q.calendar_year_quarter, q.band,
           coalesce(sum(passages) FILTER (b.quarter_no = q.quarter_no), 0) AS own,
           coalesce(sum(passages) FILTER (q.quarter_no - b.quarter_no BETWEEN 1 AND 4), 0) AS earlier
    FROM (SELECT DISTINCT calendar_year_quarter, quarter_no, unnest(range(11)) AS band FROM bands) q
    LEFT JOIN bands b ON b.band = q.band
    GROUP BY ALL
), shares AS (
    SELECT *,
           (own + 0.5)::DOUBLE / sum(own + 0.5) OVER (PARTITION BY calendar_year_quarter) AS p,
           (earlier + 0.5)::DOUBLE / sum(earlier + 0.5) OVER (PARTITION BY calendar_year_quarter) AS q
    FROM compared
)
SELECT calendar_year_quarter, sum(own)::BIGINT AS "count", sum(earlier)::BIGINT AS baseline_count,
       sum((p - q) * ln(p / q)) AS stability_index
FROM shares
GROUP BY ALL
HAVING sum(earlier) > 0

-- uses: distinct_passages
WITH taken AS (
    SELECT *, count(*) OVER (PARTITION BY calendar_year_quarter) AS passages
    FROM distinct_passages
    WHERE regexp_full_match(calendar_year_quarter, '[0-9]{4} Q[1-4]')
)
SELECT keyword, calendar_year_quarter, count(*) AS passage_count, count(DISTINCT ticker) AS ticker_count,
       count(*) / first(passages) AS passage_share,
       avg(fs_stress_score) FILTER (isfinite(fs_stress_score)) AS mean_score
FROM (SELECT *, unnest(list_distinct(regexp_extract_all(lower(text), '\p{L}+'))) AS keyword FROM taken)
WHERE keyword IN ('shortage', 'layoffs', 'restructuring', 'impairment')
GROUP BY ALL

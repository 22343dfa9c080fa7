-- uses: request_validation, request_detail_batch
WITH taken AS (
    SELECT request_id, calendar_year, calendar_year_quarter,
           CASE WHEN grouping_by <> 'Topics' THEN group_name END AS group_name,
           CASE WHEN grouping_by <> 'Groups' THEN topics END AS topics,
           CASE WHEN NOT isnan(fs_stress_score) THEN fs_stress_score END AS score
    FROM request_detail_batch d
    JOIN request_validation USING (request_id)
    WHERE calendar_year IS NOT NULL AND calendar_quarter IS NOT NULL
      AND (grouping_by = 'Topics' OR d.group_name IS NOT NULL)
), quarters AS (
    SELECT request_id, (n // 4) || ' Q' || (n % 4 + 1) AS calendar_year_quarter
    FROM (
        SELECT request_id, unnest(range(min(calendar_year) * 4, max(calendar_year) * 4 + 4)) AS n
        FROM taken
        GROUP BY request_id
    )
), grid AS (
    SELECT *
    FROM (SELECT DISTINCT request_id, group_name FROM taken)
    JOIN (SELECT DISTINCT request_id, topics FROM taken) USING (request_id)
    JOIN quarters USING (request_id)
), cells AS (
    SELECT request_id, group_name, topics, calendar_year_quarter,
           avg(score) AS mean, stddev_samp(score) AS deviation, count(score)::DOUBLE AS volume
    FROM taken
    GROUP BY ALL
), panel AS (
    SELECT g.*, c.volume, v.grouping_by,
           CASE v.measure WHEN 'count' THEN 'count' WHEN 'std_fs_stress_score' THEN 'STD' ELSE 'AVG' END AS tag,
           CASE tag WHEN 'count' THEN c.volume WHEN 'STD' THEN c.deviation ELSE c.mean END AS value
    FROM grid g
    JOIN request_validation v ON v.request_id = g.request_id
    LEFT JOIN cells c ON c.request_id = g.request_id AND c.calendar_year_quarter = g.calendar_year_quarter
        AND c.group_name IS NOT DISTINCT FROM g.group_name AND c.topics IS NOT DISTINCT FROM g.topics
)
SELECT request_id, group_name, topics,
       CASE grouping_by WHEN 'Topics' THEN topics || ' Score ' || tag
                        WHEN 'Groups' THEN group_name || ' - ' || tag
                        ELSE group_name || ' - ' || topics || ' Score ' || tag END AS series,
       calendar_year_quarter, tag AS measure, value
FROM panel
UNION ALL
SELECT request_id, group_name, topics, topics || ' Count', calendar_year_quarter, 'count', volume
FROM panel
WHERE grouping_by = 'Topics'

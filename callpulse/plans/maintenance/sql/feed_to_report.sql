-- uses: nightly_utterances, group_membership
WITH winners AS (
    SELECT id, calendar_year, calendar_quarter, calendar_year_quarter, group_name, tag.label AS topics,
           CASE WHEN NOT isnan(fs_stress_score) THEN fs_stress_score END AS score
    FROM (SELECT * EXCLUDE (topics), unnest(topics) AS tag FROM nightly_utterances)
    JOIN group_membership USING (ticker)
    WHERE calendar_year_quarter BETWEEN '2008 Q2' AND '2024 Q3'
      AND (tag.score >= 0.9 OR isnan(tag.score))
      AND tag.label IN (SELECT topic FROM topic_catalog WHERE selected)
    QUALIFY row_number() OVER (
        PARTITION BY id, speaker, text, fs_stress_score
        ORDER BY sequence NULLS FIRST, tag.score DESC, tag.label, ticker, label NULLS FIRST, date NULLS FIRST,
                 quarter NULLS FIRST, year NULLS FIRST, title NULLS FIRST, calendar_year NULLS FIRST,
                 calendar_quarter NULLS FIRST, calendar_year_quarter
    ) = 1
), dated AS (
    SELECT * FROM winners WHERE calendar_year IS NOT NULL AND calendar_quarter IS NOT NULL
), spine AS (
    SELECT (n // 4) || ' Q' || (n % 4 + 1) AS calendar_year_quarter
    FROM (SELECT unnest(range(min(calendar_year) * 4, max(calendar_year) * 4 + 4)) AS n FROM dated)
), grid AS (
    SELECT * FROM (SELECT DISTINCT group_name FROM dated), (SELECT DISTINCT topics FROM dated), spine
)
SELECT *
FROM grid
LEFT JOIN (
    SELECT group_name, topics, calendar_year_quarter,
           avg(score) AS avg_fs_stress_score, stddev_samp(score) AS std_fs_stress_score, count(score) AS "count",
           count(DISTINCT id) FILTER (stored_id IS NULL) AS new_call_count
    FROM dated
    LEFT JOIN (SELECT DISTINCT id AS stored_id FROM utterances) ON stored_id = id
    GROUP BY ALL
) USING (group_name, topics, calendar_year_quarter)

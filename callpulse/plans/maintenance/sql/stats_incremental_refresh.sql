-- uses: merged_utterances, group_membership
WITH winners AS (
    SELECT calendar_year, calendar_quarter, calendar_year_quarter, group_name, tag.label AS topics,
           CASE WHEN NOT isnan(fs_stress_score) THEN fs_stress_score END AS score
    FROM (SELECT * EXCLUDE (topics), unnest(topics) AS tag FROM merged_utterances)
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
)
SELECT * EXCLUDE (score),
       avg(score) AS avg_fs_stress_score, stddev_samp(score) AS std_fs_stress_score, count(score) AS "count"
FROM winners
WHERE calendar_year IS NOT NULL AND calendar_quarter IS NOT NULL
GROUP BY ALL

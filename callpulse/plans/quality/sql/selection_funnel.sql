-- uses: detail_report, dated_scores
WITH listed AS (
    SELECT * FROM utterances WHERE ticker IN (SELECT ticker FROM group_members)
), in_range AS (
    SELECT * FROM listed WHERE calendar_year_quarter BETWEEN '2008 Q2' AND '2024 Q3'
), tags AS (
    SELECT unnest(topics) AS tag FROM in_range
), confident AS (
    SELECT * FROM tags WHERE tag.score >= 0.9 OR isnan(tag.score)
)
SELECT 1 AS stage_no, 'scanned' AS stage, count(*) AS row_count FROM utterances
UNION ALL SELECT 2, 'ticker', count(*) FROM listed
UNION ALL SELECT 3, 'range', count(*) FROM in_range
UNION ALL SELECT 4, 'tags', count(*) FROM tags
UNION ALL SELECT 5, 'confidence', count(*) FROM confident
UNION ALL SELECT 6, 'topic', count(*) FROM confident WHERE tag.label IN (SELECT topic FROM topic_catalog WHERE selected)
UNION ALL SELECT 7, 'distinct', count(*) FROM detail_report
UNION ALL SELECT 8, 'counted', count(score) FROM dated_scores

-- uses: quarter_scores
WITH means AS (SELECT topics, quarter_no, avg(score) AS mean FROM quarter_scores GROUP BY ALL)
SELECT a.topics AS topic_a, b.topics AS topic_b, b.quarter_no - a.quarter_no AS lag_quarters,
       count(*) AS pair_count,
       CASE WHEN min(a.mean) < max(a.mean) AND min(b.mean) < max(b.mean) THEN corr(a.mean, b.mean) END AS correlation
FROM means a
JOIN means b ON a.topics <> b.topics AND b.quarter_no - a.quarter_no BETWEEN 0 AND 4
GROUP BY ALL
HAVING count(*) >= 8

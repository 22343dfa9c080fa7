-- uses: standard_tags
WITH tags AS (
    SELECT * FROM standard_tags WHERE (topic_score >= 0.9 OR isnan(topic_score)) AND isfinite(fs_stress_score)
), in_window AS (
    SELECT tags.*, (date_trunc('month', date) + to_months(ahead::INT))::DATE AS as_of
    FROM tags, range(1, 13) months(ahead)
)
SELECT ticker, as_of, count(*) AS "count", avg(fs_stress_score) AS mean_score,
       count(DISTINCT id) AS call_count, max(date) AS last_call_date
FROM in_window own
ANTI JOIN tags better
  ON better.id IS NOT DISTINCT FROM own.id AND better.speaker IS NOT DISTINCT FROM own.speaker
 AND better.text IS NOT DISTINCT FROM own.text AND better.fs_stress_score = own.fs_stress_score
 AND better.preference < own.preference AND better.created_at < own.as_of
WHERE own.created_at < own.as_of
GROUP BY ticker, as_of

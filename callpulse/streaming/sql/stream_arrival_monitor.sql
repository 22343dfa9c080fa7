SELECT created_at::DATE AS load_day, count(*) AS row_count,
       count(*) FILTER (fs_stress_score IS NULL OR isnan(fs_stress_score)) AS unscored_rows,
       count(*) FILTER (topics IS NULL OR len(topics) = 0) AS untagged_rows,
       count(*) FILTER (created_at::DATE - date > 30) AS late_rows,
       max(created_at::DATE - date)::INT AS max_lag_days
FROM utterances
GROUP BY load_day

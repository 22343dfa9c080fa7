SELECT *,
       CASE WHEN start_key IS NULL OR end_key IS NULL THEN 'bad_period'
            WHEN isnan(threshold) OR threshold < 0 OR threshold > 1 THEN 'bad_threshold'
            WHEN measure NOT IN ('avg_fs_stress_score', 'std_fs_stress_score', 'count') THEN 'bad_measure'
            WHEN grouping_by NOT IN ('Topics', 'Groups', 'Topics and Groups') THEN 'bad_grouping'
            WHEN start_key > end_key THEN 'reversed_range'
            WHEN ticker_count = 0 THEN 'no_tickers'
            WHEN topic_count = 0 THEN 'no_topics' END AS problem
FROM (
    SELECT request_id,
           CASE WHEN start_year BETWEEN 1000 AND 9999 AND start_quarter IN ('Q1', 'Q2', 'Q3', 'Q4')
                THEN start_year || ' ' || start_quarter END AS start_key,
           CASE WHEN end_year BETWEEN 1000 AND 9999 AND end_quarter IN ('Q1', 'Q2', 'Q3', 'Q4')
                THEN end_year || ' ' || end_quarter END AS end_key,
           coalesce(threshold, 0.9) AS threshold,
           coalesce(measure, 'avg_fs_stress_score') AS measure,
           coalesce(grouping_by, 'Topics') AS grouping_by,
           coalesce(list_unique(flatten(list_transform(ticker_groups, lambda g: g.tickers))), 0)::INT
               AS ticker_count,
           coalesce(list_unique(topics), 0)::INT AS topic_count
    FROM saved_requests
)

-- uses: stats_by_group_topic, stats_incremental_refresh
SELECT calendar_year, calendar_quarter, calendar_year_quarter, group_name, topics,
       coalesce(b."count", 0) AS count_before, coalesce(a."count", 0) AS count_after,
       b.avg_fs_stress_score AS mean_before, a.avg_fs_stress_score AS mean_after,
       mean_after - mean_before AS mean_change
FROM stats_by_group_topic b
FULL JOIN stats_incremental_refresh a USING (calendar_year, calendar_quarter, calendar_year_quarter, group_name, topics)
WHERE count_before <> count_after OR (abs(mean_change) > 1e-9 AND NOT isnan(mean_change))

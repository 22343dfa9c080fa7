-- The rows of the score imputation without its predictions.
-- uses: distinct_passages
SELECT id, speaker, text, fs_stress_score,
       CASE WHEN isfinite(fs_stress_score) IS NOT TRUE THEN 'unscored'
            WHEN calendar_year >= 2021 THEN 'test'
            ELSE 'train' END AS data_split
FROM distinct_passages

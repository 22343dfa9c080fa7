-- uses: quarter_scores
SELECT topics, calendar_year_quarter,
       row_number() OVER (
           PARTITION BY topics, calendar_year_quarter
           ORDER BY score DESC, id NULLS FIRST, sequence NULLS FIRST, speaker NULLS FIRST, text NULLS FIRST
       )::INT AS place,
       id, sequence, ticker, group_name, speaker, text, fs_stress_score
FROM quarter_scores
QUALIFY place <= 5

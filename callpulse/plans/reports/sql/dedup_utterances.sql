-- uses: confident_tags
SELECT * EXCLUDE (topic_label, topic_score), topic_label AS topics, topic_score
FROM confident_tags
QUALIFY row_number() OVER (
    PARTITION BY id, speaker, text, fs_stress_score
    ORDER BY sequence NULLS FIRST, topic_score DESC, topic_label, ticker NULLS FIRST, label NULLS FIRST,
             date NULLS FIRST, quarter NULLS FIRST, year NULLS FIRST, title NULLS FIRST,
             calendar_year NULLS FIRST, calendar_quarter NULLS FIRST, calendar_year_quarter NULLS FIRST,
             created_at NULLS FIRST
) = 1

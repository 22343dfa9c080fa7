-- uses: all_tags
SELECT id, sequence, ticker, calendar_year_quarter, topic_label, topic_score,
       coalesce(topic_label IN (SELECT topic FROM topic_catalog WHERE selected)
                AND (topic_score >= 0.9 OR isnan(topic_score)), false) AS qualifies
FROM all_tags

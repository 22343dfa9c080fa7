-- The tags of the standard companies, quarters and topics at any confidence, numbered best first.
-- uses: all_tags, group_membership
SELECT t.*, m.group_name,
       row_number() OVER (
           ORDER BY sequence NULLS FIRST, topic_score DESC, topic_label, t.ticker, label NULLS FIRST,
                    date NULLS FIRST, quarter NULLS FIRST, year NULLS FIRST, title NULLS FIRST,
                    calendar_year NULLS FIRST, calendar_quarter NULLS FIRST, calendar_year_quarter,
                    created_at NULLS FIRST
       ) AS preference
FROM all_tags t
JOIN group_membership m ON m.ticker = t.ticker
WHERE calendar_year_quarter BETWEEN '2008 Q2' AND '2024 Q3'
  AND topic_label IN (SELECT topic FROM topic_catalog WHERE selected)

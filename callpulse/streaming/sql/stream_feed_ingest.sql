-- uses: decoded_lines, feed_ingest
SELECT file_name, status, count(*) AS line_count, coalesce(sum(tag_count), 0)::BIGINT AS tag_count
FROM feed_ingest
JOIN decoded_lines USING (line_id, status)
GROUP BY ALL

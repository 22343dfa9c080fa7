-- uses: decoded_lines
SELECT line_id, status, (j ->> 'id')::BIGINT AS id, (j ->> 'sequence')::BIGINT AS sequence,
       j ->> 'ticker' AS ticker, (j ->> 'date')::DATE AS date, j ->> 'text' AS text,
       (j ->> 'fs_stress_score')::DOUBLE AS fs_stress_score, (j ->> 'created_at')::TIMESTAMP AS created_at,
       CASE WHEN json_type(j, '$.topics') = 'ARRAY' THEN json_array_length(j, '$.topics')::INT END AS tag_count
FROM (SELECT line_id, status, CASE WHEN status = 'accepted' THEN j END AS j FROM decoded_lines)

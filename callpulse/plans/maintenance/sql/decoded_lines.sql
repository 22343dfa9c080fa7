-- Each distinct line with its status and its JSON object, if it has one.
SELECT line_id, file_name, j,
       CASE WHEN payload IS NULL OR trim(payload, ' ') = '' THEN 'blank'
            WHEN j IS NULL
              OR json_type(j, '$.id') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
              OR json_type(j, '$.sequence') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
              OR json_type(j, '$.year') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
              OR json_type(j, '$.calendar_year') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
              OR json_type(j, '$.fs_stress_score') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
              OR json_type(j, '$.topics') NOT IN ('NULL', 'ARRAY')
              OR ((j ->> 'date') IS NOT NULL AND try_cast(j ->> 'date' AS DATE) IS NULL)
              OR ((j ->> 'created_at') IS NOT NULL AND try_cast(j ->> 'created_at' AS TIMESTAMP) IS NULL)
                 THEN 'malformed'
            WHEN (j ->> 'id') IS NULL OR (j ->> 'sequence') IS NULL THEN 'no_key'
            ELSE 'accepted' END AS status
FROM (
    SELECT DISTINCT line_id, file_name, payload,
           CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN try_cast(payload AS JSON) END AS j
    FROM feed_lines
)

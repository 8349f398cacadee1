WITH t AS (SELECT seq, received_at, line, trim(line, ' ' || chr(9) || chr(13) || chr(10) || chr(11) || chr(12)) AS s FROM item_lines)
SELECT seq, received_at, line,
       CASE WHEN s = '' THEN 'blank'
            WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN 'overflow'
            ELSE 'not_integer' END AS reason
FROM t
WHERE NOT (regexp_full_match(s, '[+-]?[0-9]+') AND TRY_CAST(s AS BIGINT) IS NOT NULL)

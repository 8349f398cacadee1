WITH p AS (
    SELECT file_name, line_no, line, string_split(line, ',') AS f FROM edge_lines
),
t AS (
    SELECT file_name, line_no,
           len(f) = 2 AS two,
           trim(f[1], ' ' || chr(9) || chr(13) || chr(10) || chr(11) || chr(12)) AS a,
           trim(f[2], ' ' || chr(9) || chr(13) || chr(10) || chr(11) || chr(12)) AS b
    FROM p
),
v AS (
    SELECT file_name, line_no, a, b,
           coalesce(two AND regexp_full_match(a, '[+-]?[0-9]+') AND TRY_CAST(a AS BIGINT) IS NOT NULL
                    AND regexp_full_match(b, '[+-]?[0-9]+') AND TRY_CAST(b AS BIGINT) IS NOT NULL, false) AS ok
    FROM t
),
good AS (SELECT file_name FROM v GROUP BY file_name HAVING bool_and(ok))
SELECT v.file_name, v.line_no, CAST(a AS BIGINT) AS src, CAST(b AS BIGINT) AS dst
FROM v JOIN good USING (file_name)

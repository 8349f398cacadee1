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
    SELECT file_name, line_no,
           coalesce(two AND regexp_full_match(a, '[+-]?[0-9]+') AND TRY_CAST(a AS BIGINT) IS NOT NULL
                    AND regexp_full_match(b, '[+-]?[0-9]+') AND TRY_CAST(b AS BIGINT) IS NOT NULL, false) AS ok
    FROM t
)
SELECT file_name, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS n_bad,
       min(line_no) FILTER (WHERE NOT ok) AS first_bad_line, count(*) FILTER (WHERE NOT ok) = 0 AS loadable
FROM v GROUP BY file_name

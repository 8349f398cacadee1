WITH p AS (
    SELECT file_name, line_no, line, string_split(line, ',') AS f FROM edge_lines
),
t AS (
    SELECT file_name, line_no, len(f) = 2 AS two,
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
good AS (SELECT file_name FROM v GROUP BY file_name HAVING bool_and(ok)),
loaded AS (SELECT CAST(a AS BIGINT) AS src, CAST(b AS BIGINT) AS dst FROM v JOIN good USING (file_name)),
g AS (SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM loaded WHERE src <> dst),
tri AS (
    SELECT a.src AS v1, a.dst AS v2, b.dst AS v3
    FROM g a JOIN g b ON a.dst = b.src JOIN g c ON c.src = a.src AND c.dst = b.dst
),
hc AS (SELECT row_id AS run, a, b, prime FROM hash_params WHERE family = 'color' AND row_id < 5),
tc AS (
    SELECT run,
           ((a * (((v1 % prime) + prime) % prime) + b) % prime) % 4 AS c1,
           ((a * (((v2 % prime) + prime) % prime) + b) % prime) % 4 AS c2,
           ((a * (((v3 % prime) + prime) % prime) + b) % prime) % 4 AS c3
    FROM tri, hc
),
runs AS (
    SELECT r.run, 16 * (SELECT count(*) FROM tc WHERE tc.run = r.run AND c1 = c2 AND c2 = c3) AS estimate
    FROM range(5) r(run)
),
n AS (SELECT count(*) AS n FROM loaded),
pp AS (SELECT src, dst, ('0x' || substr(md5(concat_ws(':', 42, src, dst)), 1, 8))::BIGINT % 4 AS part FROM g),
tp AS (
    SELECT a.part FROM pp a JOIN pp b ON a.dst = b.src AND b.part = a.part
    JOIN pp c ON c.src = a.src AND c.dst = b.dst AND c.part = a.part
)
SELECT 'color_median' AS method, CAST((SELECT n FROM n) AS BIGINT) AS n_edges, CAST(4 AS INTEGER) AS colors,
       CAST(5 AS INTEGER) AS runs, CAST((SELECT median(estimate) FROM runs) AS DOUBLE) AS triangles
UNION ALL
SELECT 'partition', CAST((SELECT n FROM n) AS BIGINT), 4, 1, CAST(16 * (SELECT count(*) FROM tp) AS DOUBLE)

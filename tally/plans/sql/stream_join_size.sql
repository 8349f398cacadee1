WITH t AS (SELECT trim(line, ' ' || chr(9) || chr(13) || chr(10) || chr(11) || chr(12)) AS s FROM item_lines),
p AS (SELECT CASE WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN TRY_CAST(s AS BIGINT) END AS item FROM t),
l AS (SELECT item, count(*) AS freq FROM p WHERE item BETWEEN 1 AND 10000 GROUP BY item),
r AS (SELECT item, count(*) AS freq FROM stream_items WHERE item BETWEEN 1 AND 10000 GROUP BY item),
both_sides AS (
    SELECT item, coalesce(l.freq, 0) AS f, coalesce(r.freq, 0) AS g FROM l FULL JOIN r USING (item)
),
s AS (SELECT row_id, a, b, ga, gb, prime FROM hash_params WHERE family = 'sketch' AND row_id < 5),
hx AS (
    SELECT both_sides.item, f, g, s.row_id,
           ((s.a * (both_sides.item % s.prime) + s.b) % s.prime) % 100 AS bucket,
           2 * (((s.ga * (both_sides.item % s.prime) + s.gb) % s.prime) % 2) - 1 AS sign
    FROM both_sides, s
),
cells AS (SELECT row_id, bucket, sum(sign * f) AS f, sum(sign * g) AS g FROM hx GROUP BY row_id, bucket),
products AS (SELECT row_id, CAST(sum(f * g) AS DOUBLE) AS product FROM cells GROUP BY row_id),
e AS (SELECT coalesce(median(product), 0) AS estimate FROM products),
x AS (
    SELECT coalesce(sum(f), 0) AS n_left, coalesce(sum(g), 0) AS n_right,
           count(*) FILTER (f > 0 AND g > 0) AS n_common, coalesce(sum(f * g), 0) AS join_size
    FROM both_sides
)
SELECT n_left, n_right, n_common, join_size, estimate AS join_size_estimate,
       CASE WHEN join_size > 0 THEN abs(estimate - join_size) / join_size END AS rel_error
FROM x, e

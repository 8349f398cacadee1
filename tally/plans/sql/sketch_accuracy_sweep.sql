WITH sets AS (
    SELECT * FROM (VALUES (0, 1000, 100, 10), (1, 5000, 100, 10), (2, 10000, 100, 10), (3, 15000, 100, 10),
                          (4, 10000, 15, 10), (5, 10000, 20, 10), (6, 10000, 50, 10),
                          (7, 10000, 100, 50), (8, 10000, 100, 100), (9, 10000, 100, 200)) t(sid, hi, w, k)
),
s AS (SELECT row_id, a, b, ga, gb, prime FROM hash_params WHERE family = 'sketch' AND row_id < 5),
f AS (
    SELECT sets.sid, sets.w, sets.k, x.item, x.freq
    FROM (SELECT item, count(*) AS freq FROM stream_items WHERE item IS NOT NULL AND item BETWEEN 1 AND 15000 GROUP BY item) x
    JOIN sets ON x.item <= sets.hi
),
hx AS (
    SELECT f.sid, f.item, f.freq, s.row_id,
           ((s.a * (((f.item % s.prime) + s.prime) % s.prime) + s.b) % s.prime) % f.w AS bucket,
           2 * (((s.ga * (((f.item % s.prime) + s.prime) % s.prime) + s.gb) % s.prime) % 2) - 1 AS sign
    FROM f, s
),
cells AS (SELECT sid, row_id, bucket, sum(sign * freq) AS counter FROM hx GROUP BY sid, row_id, bucket),
est AS (
    SELECT hx.sid, hx.item, hx.freq, median(CAST(hx.sign * cells.counter AS DOUBLE)) AS est
    FROM hx JOIN cells USING (sid, row_id, bucket)
    GROUP BY hx.sid, hx.item, hx.freq
),
top AS (SELECT sid, item, k, rank() OVER (PARTITION BY sid ORDER BY freq DESC) AS rnk FROM f),
errs AS (
    SELECT est.sid, count(*) AS n_top, avg(abs(est.freq - est.est) / est.freq) AS err
    FROM est JOIN top USING (sid, item) WHERE top.rnk <= top.k GROUP BY est.sid
),
ex AS (SELECT sid, sum(freq) AS n, CAST(sum(CAST(freq AS HUGEINT) * freq) AS DOUBLE) AS sq FROM f GROUP BY sid),
rs AS (SELECT sid, row_id, CAST(sum(CAST(counter AS HUGEINT) * counter) AS DOUBLE) AS rsq FROM cells GROUP BY sid, row_id),
ms AS (SELECT sid, median(rsq) AS msq FROM rs GROUP BY sid),
per AS (
    SELECT sets.sid, sets.hi, sets.w, sets.k, coalesce(ex.n, 0) AS n, ex.sq, ms.msq, errs.n_top, errs.err
    FROM sets LEFT JOIN ex USING (sid) LEFT JOIN ms USING (sid) LEFT JOIN errs USING (sid)
)
SELECT CAST(hi AS BIGINT) AS hi, CAST(w AS INTEGER) AS w, CAST(k AS INTEGER) AS k, CAST(n AS BIGINT) AS n_in_range,
       CAST(coalesce(n_top, 0) AS BIGINT) AS n_top,
       CASE WHEN n > 0 THEN err END AS avg_rel_error,
       CASE WHEN n > 0 THEN sq / (CAST(n AS DOUBLE) * n) END AS f2,
       CASE WHEN n > 0 THEN msq / (CAST(n AS DOUBLE) * n) END AS f2_estimate,
       CASE WHEN n > 0 AND sq > 0 THEN abs(msq - sq) / sq END AS f2_rel_error
FROM per

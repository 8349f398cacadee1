WITH t AS (
    SELECT seq, received_at, line,
           trim(line, ' ' || chr(9) || chr(13) || chr(10) || chr(11) || chr(12)) AS s
    FROM item_lines
),
p AS (
    SELECT seq, received_at, line,
           CASE WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN TRY_CAST(s AS BIGINT) END AS item,
           to_timestamp(floor(epoch_us(received_at) / 1000000)) AS batch_start
    FROM t
),
r AS (SELECT * FROM p WHERE item BETWEEN 1 AND 10000),
f AS (SELECT item, count(*) AS freq FROM r GROUP BY item),
s AS (SELECT row_id, a, b, ga, gb, prime FROM hash_params WHERE family = 'sketch' AND row_id < 5),
hx AS (
    SELECT f.item, f.freq, s.row_id,
           CAST(((s.a * (((f.item % s.prime) + s.prime) % s.prime) + s.b) % s.prime) % 100 AS INTEGER) AS bucket,
           2 * (((s.ga * (((f.item % s.prime) + s.prime) % s.prime) + s.gb) % s.prime) % 2) - 1 AS sign
    FROM f, s
),
grid AS (SELECT CAST(i // 100 AS INTEGER) AS row_id, CAST(i % 100 AS INTEGER) AS bucket FROM range(500) t(i)),
cells AS (
    SELECT grid.row_id, grid.bucket, CAST(coalesce(sum(hx.sign * hx.freq), 0) AS BIGINT) AS counter
    FROM grid LEFT JOIN hx ON hx.row_id = grid.row_id AND hx.bucket = grid.bucket
    GROUP BY grid.row_id, grid.bucket
),
est AS (
    SELECT hx.item, hx.freq, median(CAST(hx.sign * cells.counter AS DOUBLE)) AS est_freq
    FROM hx JOIN cells ON cells.row_id = hx.row_id AND cells.bucket = hx.bucket
    GROUP BY hx.item, hx.freq
),
n AS (SELECT coalesce(sum(freq), 0) AS n FROM f),
top AS (SELECT item, freq, rank() OVER (ORDER BY freq DESC) AS rnk FROM f QUALIFY rnk <= 10),
e AS (SELECT avg(abs(est.freq - est.est_freq) / est.freq) AS err FROM top JOIN est ON est.item = top.item),
rows AS (SELECT CAST(sum(CAST(counter AS HUGEINT) * counter) AS DOUBLE) AS sq FROM cells GROUP BY row_id)
SELECT CAST(5 AS INTEGER) AS d, CAST(100 AS INTEGER) AS w, CAST(1 AS BIGINT) AS lo, CAST(10000 AS BIGINT) AS hi,
       CAST(10 AS INTEGER) AS k,
       CAST((SELECT count(*) FROM p) AS BIGINT) AS n_items,
       CAST((SELECT n FROM n) AS BIGINT) AS n_in_range,
       CAST((SELECT count(*) FROM f) AS BIGINT) AS n_distinct,
       CASE WHEN (SELECT n FROM n) > 0 THEN (SELECT err FROM e) END AS avg_rel_error,
       CAST((SELECT sum(CAST(freq AS HUGEINT) * freq) FROM f) AS DOUBLE) / NULLIF(CAST((SELECT n FROM n) AS DOUBLE) * (SELECT n FROM n), 0) AS f2,
       (SELECT median(sq) FROM rows) / NULLIF(CAST((SELECT n FROM n) AS DOUBLE) * (SELECT n FROM n), 0) AS f2_estimate

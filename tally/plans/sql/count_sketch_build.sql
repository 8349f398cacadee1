WITH r AS (SELECT seq, received_at, item FROM stream_items WHERE item IS NOT NULL AND item BETWEEN 1 AND 10000),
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
n AS (SELECT coalesce(sum(freq), 0) AS n FROM f)
SELECT row_id, bucket, counter FROM cells

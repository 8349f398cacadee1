WITH c AS (
    SELECT item,
           count(*) FILTER (received_at < TIMESTAMPTZ '2026-11-03 09:30:00+00') AS freq_before,
           count(*) FILTER (received_at >= TIMESTAMPTZ '2026-11-03 09:30:00+00') AS freq_after
    FROM stream_items WHERE item BETWEEN 1 AND 10000 GROUP BY item
),
d AS (SELECT *, freq_after - freq_before AS change, rank() OVER (ORDER BY abs(freq_after - freq_before) DESC) AS place FROM c),
s AS (SELECT row_id, a, b, ga, gb, prime FROM hash_params WHERE family = 'sketch' AND row_id < 5),
hx AS (
    SELECT d.item, d.change, s.row_id,
           ((s.a * (d.item % s.prime) + s.b) % s.prime) % 100 AS bucket,
           2 * (((s.ga * (d.item % s.prime) + s.gb) % s.prime) % 2) - 1 AS sign
    FROM d, s
),
cells AS (SELECT row_id, bucket, sum(sign * change) AS counter FROM hx GROUP BY row_id, bucket),
est AS (
    SELECT item, median(CAST(sign * counter AS DOUBLE)) AS est_change
    FROM hx JOIN cells USING (row_id, bucket) GROUP BY item
)
SELECT item, freq_before, freq_after, change, est_change FROM d JOIN est USING (item) WHERE place <= 10

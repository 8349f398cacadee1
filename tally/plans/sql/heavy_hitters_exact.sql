WITH r AS (SELECT seq, received_at, item FROM stream_items WHERE item IS NOT NULL AND item BETWEEN 1 AND 10000),
f AS (SELECT item, count(*) AS freq FROM r GROUP BY item)
SELECT item, CAST(freq AS BIGINT) AS freq, freq / (SELECT sum(freq) FROM f) AS share
FROM f WHERE freq >= 0.01 * (SELECT sum(freq) FROM f)

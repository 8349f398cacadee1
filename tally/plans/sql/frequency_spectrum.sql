WITH r AS (SELECT seq, received_at, item FROM stream_items WHERE item IS NOT NULL AND item BETWEEN 1 AND 10000),
f AS (SELECT item, count(*) AS freq FROM r GROUP BY item)
SELECT CAST(freq AS BIGINT) AS freq, CAST(count(*) AS BIGINT) AS n_items FROM f GROUP BY freq

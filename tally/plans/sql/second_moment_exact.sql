WITH r AS (SELECT seq, received_at, item FROM stream_items WHERE item IS NOT NULL AND item BETWEEN 1 AND 10000),
f AS (SELECT item, count(*) AS freq FROM r GROUP BY item)
SELECT CAST(coalesce(sum(freq), 0) AS BIGINT) AS n_in_range,
       CAST(sum(CAST(freq AS HUGEINT) * freq) AS DOUBLE) / NULLIF(CAST(sum(freq) AS DOUBLE) * sum(freq), 0) AS f2
FROM f

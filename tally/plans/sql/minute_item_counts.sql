WITH x AS (
    SELECT item, received_at,
           to_timestamp(floor(epoch_us(sent_at) / 60000000) * 60) AS minute_start
    FROM stream_items WHERE item IS NOT NULL
),
y AS (SELECT *, received_at >= minute_start + INTERVAL 3 MINUTE AS late FROM x)
SELECT minute_start,
       CAST(count(*) FILTER (WHERE NOT late) AS BIGINT) AS n_items,
       CAST(count(*) FILTER (WHERE NOT late AND item BETWEEN 1 AND 10000) AS BIGINT) AS n_in_range,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS n_late
FROM y GROUP BY minute_start

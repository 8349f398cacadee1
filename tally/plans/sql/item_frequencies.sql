SELECT item, CAST(count(*) AS BIGINT) AS freq FROM stream_items WHERE item IS NOT NULL GROUP BY item

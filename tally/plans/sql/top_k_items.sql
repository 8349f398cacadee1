WITH r AS (SELECT seq, received_at, item FROM stream_items WHERE item IS NOT NULL AND item BETWEEN 1 AND 10000),
f AS (SELECT item, count(*) AS freq FROM r GROUP BY item),
top AS (
    SELECT item, freq, rank() OVER (ORDER BY freq DESC) AS rnk FROM f
    QUALIFY rnk <= 10
)
SELECT item, CAST(freq AS BIGINT) AS freq, CAST(rnk AS BIGINT) AS rank FROM top

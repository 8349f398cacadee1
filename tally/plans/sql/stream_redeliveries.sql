SELECT seq, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT received_at) AS BIGINT) AS n_arrivals,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM item_lines GROUP BY seq HAVING count(*) >= 2

SELECT seq, received_at, item FROM stream_items WHERE item IS NOT NULL AND item BETWEEN 1 AND 10000

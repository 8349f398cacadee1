SELECT CAST(count(*) AS BIGINT) AS n_total,
       CAST(count(*) FILTER (WHERE item BETWEEN 1 AND 10000) AS BIGINT) AS n_in_range,
       CAST(count(DISTINCT item) FILTER (WHERE item BETWEEN 1 AND 10000) AS BIGINT) AS n_distinct
FROM stream_items WHERE item IS NOT NULL

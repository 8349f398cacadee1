WITH ranges AS (
  SELECT CAST(a AS TIMESTAMPTZ) AS range_start, CAST(b AS TIMESTAMPTZ) AS range_end FROM (VALUES
    ('2026-11-03 09:07:00+00', '2026-11-03 09:08:00+00'), ('2026-11-03 09:13:00+00', '2026-11-03 09:41:00+00'),
    ('2026-11-03 09:30:00+00', '2026-11-03 10:20:00+00'), ('2026-11-03 09:00:00+00', '2026-11-03 10:20:00+00')) t(a, b)
), hashed AS (
  SELECT x AS item, row_id, ((a * (x % prime) + b) % prime) % 100 AS bucket, 2 * (((ga * (x % prime) + gb) % prime) % 2) - 1 AS sign
  FROM range(1, 10001) t(x), hash_params WHERE family = 'sketch' AND row_id < 5
), cells AS (
  SELECT range_start, row_id, bucket, sum(sign) AS counter
  FROM ranges JOIN stream_items ON received_at >= range_start AND received_at < range_end JOIN hashed USING (item) GROUP BY ALL
)
SELECT range_start, range_end, item, median(CAST(sign * coalesce(counter, 0) AS DOUBLE)) AS est_freq
FROM ranges CROSS JOIN hashed LEFT JOIN cells USING (range_start, row_id, bucket) GROUP BY ALL

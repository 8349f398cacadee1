WITH arrivals AS (
  SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b, date_trunc('minute', received_at) AS m
  FROM edge_arrivals WHERE src <> dst
), minutes AS (
  SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MINUTE)) AS minute_start FROM arrivals
), alive AS (
  SELECT DISTINCT minute_start, a, b FROM minutes JOIN arrivals ON m <= minute_start AND m > minute_start - INTERVAL 15 MINUTE
), triangles AS (
  SELECT x.minute_start, count(*) AS n FROM alive x JOIN alive y ON y.minute_start = x.minute_start AND y.a = x.b
  JOIN alive z ON z.minute_start = x.minute_start AND z.a = x.a AND z.b = y.b GROUP BY ALL
), edges AS (
  SELECT minute_start, count(*) AS n FROM alive GROUP BY ALL
)
SELECT minute_start, coalesce(e.n, 0) AS n_edges, coalesce(t.n, 0) AS n_triangles
FROM minutes LEFT JOIN edges e USING (minute_start) LEFT JOIN triangles t USING (minute_start)

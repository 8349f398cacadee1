WITH edges AS (
  SELECT least(src, dst) AS a, greatest(src, dst) AS b, min(received_at) AS arrived
  FROM edge_arrivals WHERE src <> dst GROUP BY ALL
), triangles AS (
  SELECT date_trunc('minute', greatest(x.arrived, y.arrived, z.arrived)) AS minute_start, count(*) AS n
  FROM edges x JOIN edges y ON y.a = x.b JOIN edges z ON z.a = x.a AND z.b = y.b GROUP BY ALL
), minutes AS (
  SELECT date_trunc('minute', arrived) AS minute_start, count(*) AS n FROM edges GROUP BY ALL
)
SELECT minute_start, m.n AS new_edges, coalesce(t.n, 0) AS new_triangles,
  CAST(sum(m.n) OVER (ORDER BY minute_start) AS BIGINT) AS n_edges,
  CAST(sum(coalesce(t.n, 0)) OVER (ORDER BY minute_start) AS BIGINT) AS n_triangles
FROM minutes m LEFT JOIN triangles t USING (minute_start)

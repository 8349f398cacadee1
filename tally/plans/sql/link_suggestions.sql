WITH e AS (
    SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b
    FROM friend_edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
),
n AS (SELECT a AS v, b AS w FROM e UNION ALL SELECT b, a FROM e),
c AS (
    SELECT x.w AS vertex, y.w AS suggested, count(*) AS n_common
    FROM n x JOIN n y ON x.v = y.v AND x.w <> y.w GROUP BY ALL
),
r AS (
    SELECT vertex, row_number() OVER (PARTITION BY vertex ORDER BY n_common DESC, suggested) AS rank, suggested, n_common
    FROM c ANTI JOIN n ON c.vertex = n.v AND c.suggested = n.w
)
SELECT vertex, CAST(rank AS INTEGER) AS rank, suggested, n_common FROM r WHERE rank <= 10

WITH g AS (
    SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
    FROM friend_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
),
s AS (
    SELECT src, dst FROM g
    WHERE ('0x' || substr(md5(concat_ws(':', 42, src, dst)), 1, 8))::BIGINT < 0.5 * 4294967296
),
t AS (
    SELECT count(*) AS n
    FROM s a JOIN s b ON a.dst = b.src JOIN s c ON c.src = a.src AND c.dst = b.dst
)
SELECT (SELECT count(*) FROM g) AS n_edges, (SELECT count(*) FROM s) AS n_sampled,
       n AS sample_triangles, n / power(0.5, 3) AS estimate
FROM t

WITH g AS (
    SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
    FROM friend_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
),
r AS (
    SELECT count(*) AS n_rows,
           count(*) FILTER (WHERE src IS NULL OR dst IS NULL) AS n_null,
           count(*) FILTER (WHERE src = dst) AS n_self_loops,
           count(*) FILTER (WHERE src <> dst) AS n_proper
    FROM friend_edges
)
SELECT CAST(n_rows AS BIGINT) AS n_rows, CAST(n_null AS BIGINT) AS n_null,
       CAST(n_self_loops AS BIGINT) AS n_self_loops,
       CAST((SELECT count(*) FROM g) AS BIGINT) AS n_simple_edges,
       CAST(n_proper - (SELECT count(*) FROM g) AS BIGINT) AS n_extra_copies
FROM r

WITH g AS (
    SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
    FROM friend_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
)
SELECT CAST(('0x' || substr(md5(concat_ws(':', 42, src, dst)), 1, 8))::BIGINT % 4 AS INTEGER) AS part, src, dst
FROM g

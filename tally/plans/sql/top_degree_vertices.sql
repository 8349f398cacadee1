WITH g AS (
    SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
    FROM friend_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
),
deg AS (
    SELECT vertex, count(*) AS degree
    FROM (SELECT src AS vertex FROM g UNION ALL SELECT dst FROM g)
    GROUP BY vertex
),
ranked AS (SELECT vertex, degree, rank() OVER (ORDER BY degree DESC) AS rnk FROM deg)
SELECT vertex, CAST(degree AS BIGINT) AS degree, CAST(rnk AS BIGINT) AS rank
FROM ranked
WHERE degree >= (SELECT min(degree) FROM (SELECT degree FROM deg ORDER BY degree DESC LIMIT 20))

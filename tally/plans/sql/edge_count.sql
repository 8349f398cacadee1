SELECT CAST(count(*) AS BIGINT) AS n_edges FROM friend_edges

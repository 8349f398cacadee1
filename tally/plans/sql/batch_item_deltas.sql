WITH t AS (
    SELECT seq, received_at, line,
           trim(line, ' ' || chr(9) || chr(13) || chr(10) || chr(11) || chr(12)) AS s
    FROM item_lines
),
p AS (
    SELECT seq, received_at, line,
           CASE WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN TRY_CAST(s AS BIGINT) END AS item,
           to_timestamp(floor(epoch_us(received_at) / 1000000)) AS batch_start
    FROM t
),
r AS (SELECT * FROM p WHERE item BETWEEN 1 AND 10000),
f AS (SELECT item, count(*) AS freq FROM r GROUP BY item)
SELECT batch_start, item, CAST(count(*) AS BIGINT) AS freq FROM r GROUP BY batch_start, item

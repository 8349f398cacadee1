WITH t AS (
  SELECT to_timestamp(floor(epoch_us(received_at) / 1000000)) AS batch_start,
    trim(line, ' ' || chr(9) || chr(13) || chr(10) || chr(11) || chr(12)) AS s FROM item_lines
), p AS (
  SELECT dense_rank() OVER (ORDER BY batch_start) AS batch,
    CASE WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN TRY_CAST(s AS BIGINT) END AS item FROM t
), runs AS (
  SELECT * FROM (VALUES (1, 30), (2, 9999999)) r(run, last)
), totals AS (
  SELECT run, count(DISTINCT batch) AS n_batches, count(batch) AS n_items FROM runs LEFT JOIN p ON batch <= last GROUP BY run
), f AS (
  SELECT run, item, count(*) AS freq FROM runs JOIN p ON batch <= last WHERE item BETWEEN 1 AND 10000 GROUP BY ALL
), exact AS (
  SELECT run, sum(freq) AS n, count(*) AS n_distinct, CAST(sum(CAST(freq AS HUGEINT) * freq) AS DOUBLE) AS squares FROM f GROUP BY run
), hashed AS (
  SELECT run, item, freq, row_id, ((a * (item % prime) + b) % prime) % 100 AS bucket, 2 * (((ga * (item % prime) + gb) % prime) % 2) - 1 AS sign
  FROM f, hash_params WHERE family = 'sketch' AND row_id < 5
), cells AS (
  SELECT run, row_id, bucket, sum(sign * freq) AS counter FROM hashed GROUP BY ALL
), sketched AS (
  SELECT run, median(squares) AS squares FROM (
    SELECT run, row_id, CAST(sum(CAST(counter AS HUGEINT) * counter) AS DOUBLE) AS squares FROM cells GROUP BY ALL
  ) GROUP BY run
), estimated AS (
  SELECT run, item, freq, median(CAST(sign * counter AS DOUBLE)) AS estimate, rank() OVER (PARTITION BY run ORDER BY freq DESC) AS place
  FROM hashed JOIN cells USING (run, row_id, bucket) GROUP BY run, item, freq
), errors AS (
  SELECT run, avg(abs(freq - estimate) / freq) AS avg_rel_error FROM estimated WHERE place <= 10 GROUP BY run
)
SELECT run, n_batches, n_items, CAST(coalesce(n, 0) AS BIGINT) AS n_in_range, coalesce(n_distinct, 0) AS n_distinct, avg_rel_error,
  exact.squares / (CAST(n AS DOUBLE) * n) AS f2, sketched.squares / (CAST(n AS DOUBLE) * n) AS f2_estimate
FROM totals LEFT JOIN exact USING (run) LEFT JOIN sketched USING (run) LEFT JOIN errors USING (run)

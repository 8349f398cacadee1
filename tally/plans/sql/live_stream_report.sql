WITH p AS (
  SELECT date_trunc('minute', received_at) AS minute_start,
    trim(line, ' ' || chr(9) || chr(13) || chr(10) || chr(11) || chr(12)) AS s FROM item_lines
), x AS (
  SELECT minute_start, CASE WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN TRY_CAST(s AS BIGINT) END AS item FROM p
), minutes AS (
  SELECT DISTINCT minute_start AS m FROM x
), totals AS (
  SELECT m, count(*) AS n_lines, count(*) FILTER (WHERE item IS NULL) AS n_malformed,
    count(*) FILTER (WHERE item BETWEEN 1 AND 10000) AS n
  FROM minutes JOIN x ON minute_start <= m GROUP BY m
), f AS (
  SELECT m, item, count(*) AS freq FROM minutes JOIN x ON minute_start <= m WHERE item BETWEEN 1 AND 10000 GROUP BY ALL
), exact AS (
  SELECT m, count(*) AS n_distinct, CAST(sum(CAST(freq AS HUGEINT) * freq) AS DOUBLE) AS squares FROM f GROUP BY m
), cells AS (
  SELECT m, row_id, ((a * (item % prime) + b) % prime) % 100 AS bucket,
    sum(freq * (2 * (((ga * (item % prime) + gb) % prime) % 2) - 1)) AS counter
  FROM f, hash_params WHERE family = 'sketch' AND row_id < 5 GROUP BY ALL
), sketched AS (
  SELECT m, median(squares) AS squares FROM (
    SELECT m, row_id, CAST(sum(CAST(counter AS HUGEINT) * counter) AS DOUBLE) AS squares FROM cells GROUP BY ALL
  ) GROUP BY m
)
SELECT m AS minute_start, n_lines, n_malformed, n AS n_in_range, coalesce(n_distinct, 0) AS n_distinct,
  exact.squares / (CAST(n AS DOUBLE) * n) AS f2, sketched.squares / (CAST(n AS DOUBLE) * n) AS f2_estimate
FROM totals LEFT JOIN exact USING (m) LEFT JOIN sketched USING (m)

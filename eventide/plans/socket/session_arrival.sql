-- Arrival-time sessions per word with a 5 s gap.
WITH split AS (
  SELECT line_id, arrived_at, string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM socket_lines WHERE channel = 'word_counts'
), typed AS (
  SELECT line_id, arrived_at, len(f) AS nf, f[1] AS word, CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN try_cast(f[2] AS INTEGER) END AS n FROM split
), lines AS (SELECT line_id, arrived_at, word, n FROM typed WHERE nf >= 2 AND n IS NOT NULL), marked AS (
  SELECT *, epoch_us(arrived_at) AS t,
         CASE WHEN epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER (PARTITION BY word ORDER BY arrived_at, line_id) <= 5000000 THEN 0 ELSE 1 END AS s0
  FROM lines
), numbered AS (
  SELECT *, sum(s0) OVER (PARTITION BY word ORDER BY arrived_at, line_id ROWS UNBOUNDED PRECEDING) AS s FROM marked
)
SELECT word, to_timestamp(0) + to_microseconds(min(t)) AS session_start, to_timestamp(0) + to_microseconds(max(t) + 5000000) AS session_end,
       sum(n::BIGINT)::BIGINT AS total, count(*) AS lines
FROM numbered GROUP BY word, s

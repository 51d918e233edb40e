-- Event-time sessions per word (5 s gap) after dropping late lines.
WITH split AS (
  SELECT line_id, arrived_at, string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM socket_lines WHERE channel = 'timed_words'
), typed AS (
  SELECT line_id, arrived_at, len(f) AS nf, CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS ts_ms, f[2] AS word, CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN try_cast(f[3] AS INTEGER) END AS n FROM split
), lines AS (
  SELECT line_id, ts_ms, word, n,
         max(ts_ms) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM typed WHERE nf >= 3 AND ts_ms IS NOT NULL AND n IS NOT NULL
), dropped AS (
  SELECT c.line_id FROM lines c
  WHERE c.ts_ms + 4999 <= c.wm
    AND NOT EXISTS (
      SELECT 1 FROM lines o
      WHERE o.word = c.word AND o.line_id < c.line_id AND abs(o.ts_ms - c.ts_ms) <= 5000 AND o.ts_ms + 4999 > c.wm)
), kept AS (
  SELECT * FROM lines WHERE line_id NOT IN (SELECT line_id FROM dropped)
), marked AS (
  SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY word ORDER BY ts_ms, line_id) <= 5000 THEN 0 ELSE 1 END AS s0 FROM kept
), numbered AS (
  SELECT *, sum(s0) OVER (PARTITION BY word ORDER BY ts_ms, line_id ROWS UNBOUNDED PRECEDING) AS s FROM marked
)
SELECT word, to_timestamp(0) + to_microseconds(min(ts_ms) * 1000) AS session_start, to_timestamp(0) + to_microseconds((max(ts_ms) + 5000) * 1000) AS session_end,
       sum(n::BIGINT)::BIGINT AS total
FROM numbered GROUP BY word, s

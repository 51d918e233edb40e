-- Per-word 5 s event-time sums of windows closed by the watermark.
WITH split AS (
  SELECT line_id, arrived_at, string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM socket_lines WHERE channel = 'timed_words'
), typed AS (
  SELECT line_id, arrived_at, len(f) AS nf, CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS ts_ms, f[2] AS word, CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN try_cast(f[3] AS INTEGER) END AS n FROM split
), lines AS (
  SELECT line_id, ts_ms, word, n,
         max(ts_ms) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM typed WHERE nf >= 3 AND ts_ms IS NOT NULL AND n IS NOT NULL
), b AS (SELECT *, ts_ms - (((ts_ms % 5000) + 5000) % 5000) AS ws FROM lines)
SELECT word, to_timestamp(0) + to_microseconds(ws * 1000) AS window_start, to_timestamp(0) + to_microseconds((ws + 5000) * 1000) AS window_end, sum(n::BIGINT)::BIGINT AS total
FROM b
WHERE (wm IS NULL OR ws + 4999 > wm) AND ws + 5000 <= (SELECT max(ts_ms) FROM lines)
GROUP BY word, ws

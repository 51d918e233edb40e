-- Landed and malformed lines per channel and arrival hour.
WITH split AS (
  SELECT channel, arrived_at, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM socket_lines
), checked AS (
  SELECT channel, epoch_us(arrived_at) - (((epoch_us(arrived_at) % 3600000000) + 3600000000) % 3600000000) AS hs,
    CASE channel
      WHEN 'numbers' THEN len(f) >= 1 AND CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN try_cast(f[1] AS INTEGER) END IS NOT NULL
      WHEN 'word_counts' THEN len(f) >= 2 AND CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN try_cast(f[2] AS INTEGER) END IS NOT NULL
      WHEN 'counters' THEN len(f) >= 3 AND CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN try_cast(f[3] AS INTEGER) END IS NOT NULL
      WHEN 'timed_words' THEN len(f) >= 3 AND CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN try_cast(f[3] AS INTEGER) END IS NOT NULL AND CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN try_cast(f[1] AS BIGINT) END IS NOT NULL
      ELSE false END AS valid
  FROM split
)
SELECT channel, to_timestamp(0) + to_microseconds(hs) AS hour_start, count(*) AS lines, count(*) FILTER (WHERE NOT valid) AS malformed
FROM checked GROUP BY channel, hs

-- Every socket line typed by the layout of its channel.
WITH split AS (
  SELECT line_id, channel, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM socket_lines
), typed AS (
  SELECT line_id, channel, len(f) AS nf,
    CASE channel WHEN 'numbers' THEN CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN try_cast(f[1] AS INTEGER) END WHEN 'word_counts' THEN CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN try_cast(f[2] AS INTEGER) END
                 WHEN 'counters' THEN CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN try_cast(f[3] AS INTEGER) END WHEN 'timed_words' THEN CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN try_cast(f[3] AS INTEGER) END END AS n,
    CASE channel WHEN 'word_counts' THEN f[1] WHEN 'timed_words' THEN f[2] END AS word,
    CASE channel WHEN 'counters' THEN f[1] END AS key1,
    CASE channel WHEN 'counters' THEN f[2] END AS key2,
    CASE channel WHEN 'timed_words' THEN CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN try_cast(f[1] AS BIGINT) END END AS ts_ms
  FROM split
), checked AS (
  SELECT *, CASE channel
      WHEN 'numbers' THEN nf >= 1 AND n IS NOT NULL
      WHEN 'word_counts' THEN nf >= 2 AND n IS NOT NULL
      WHEN 'counters' THEN nf >= 3 AND n IS NOT NULL
      WHEN 'timed_words' THEN nf >= 3 AND n IS NOT NULL AND ts_ms IS NOT NULL
      ELSE false END AS valid
  FROM typed
)
SELECT line_id, channel, valid,
  CASE WHEN valid THEN word END AS word, CASE WHEN valid THEN key1 END AS key1,
  CASE WHEN valid THEN key2 END AS key2, CASE WHEN valid THEN ts_ms END AS ts_ms,
  CASE WHEN valid THEN n END AS n
FROM checked

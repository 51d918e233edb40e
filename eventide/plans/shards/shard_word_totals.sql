-- Total n and lines per word over complete word,n lines.
WITH a AS (SELECT DISTINCT ON (shard, append_no) shard, append_no, data FROM shard_appends),
files AS (SELECT shard, string_split(string_agg(data, '' ORDER BY append_no), chr(10)) AS segs FROM a GROUP BY shard),
parts AS (SELECT shard, len(segs) AS n, generate_subscripts(segs, 1) AS i, unnest(segs) AS seg FROM files),
lines AS (SELECT string_split(regexp_replace(regexp_replace(seg, chr(13) || '$', ''), ',+$', ''), ',') AS f FROM parts WHERE i < n),
typed AS (
  SELECT f[1] AS word, CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN try_cast(f[2] AS INTEGER) END AS n, len(f) AS nf FROM lines
)
SELECT word, sum(n::BIGINT)::BIGINT AS total, count(*) AS lines FROM typed WHERE nf >= 2 AND n IS NOT NULL GROUP BY word

-- Complete lines of each shard file with their byte offsets.
WITH a AS (SELECT DISTINCT ON (shard, append_no) shard, append_no, data FROM shard_appends),
files AS (SELECT shard, string_split(string_agg(data, '' ORDER BY append_no), chr(10)) AS segs FROM a GROUP BY shard),
parts AS (SELECT shard, len(segs) AS n, generate_subscripts(segs, 1) AS i, unnest(segs) AS seg FROM files),
placed AS (
  SELECT *, coalesce(sum(strlen(seg) + 1) OVER (PARTITION BY shard ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS byte_offset
  FROM parts
)
SELECT CAST(shard AS VARCHAR) AS shard, byte_offset::BIGINT AS byte_offset, regexp_replace(seg, chr(13) || '$', '') AS line
FROM placed WHERE i < n

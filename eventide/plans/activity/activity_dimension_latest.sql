-- Current row per activity id.
SELECT aid, name, version, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY aid ORDER BY version DESC, updated_at DESC, name DESC NULLS LAST) AS r FROM activities
) WHERE r = 1

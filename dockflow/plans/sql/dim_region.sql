-- Region dimension: the newest region capture plus the unknown member.
SELECT region_id, region_name, _ingested_at AS loaded_at
FROM region_captures WHERE captured_at = (SELECT max(captured_at) FROM region_captures)
UNION ALL
SELECT '-1', 'Unknown', CAST(NULL AS TIMESTAMPTZ)

-- Station dimension over station_history: numbered, keyed, back-dated, named regions, unknown member.
SELECT md5(v.station_id || '-' || CAST(epoch_us(v.valid_from) AS VARCHAR)) AS station_key,
  v.station_id, CAST(v.version_number AS INTEGER) AS version_number,
  v.station_name, v.short_name, v.latitude, v.longitude, v.capacity, v.station_type, v.has_kiosk,
  coalesce(v.region_id, '-1') AS region_id,
  coalesce(r.region_name, 'Unknown') AS region_name,
  CASE WHEN v.version_number = 1 THEN TIMESTAMPTZ '1970-01-01 00:00:00+00' ELSE v.valid_from END AS valid_from,
  v.valid_to, v.valid_to IS NULL AS is_current
FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY valid_from) AS version_number
      FROM station_history) v
LEFT JOIN (
  SELECT region_id, min(region_name) AS region_name FROM region_captures
  WHERE captured_at = (SELECT max(captured_at) FROM region_captures) AND region_id IS NOT NULL
  GROUP BY region_id) r ON r.region_id = v.region_id
UNION ALL
SELECT 'UNKNOWN', '-1', 0, 'Unknown station', NULL, NULL, NULL, NULL, NULL, NULL, '-1', 'Unknown',
  TIMESTAMPTZ '1970-01-01 00:00:00+00', NULL, false

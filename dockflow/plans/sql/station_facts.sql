-- Facts: clean_status joined to the dim_station version valid at capture time.
SELECT s.captured_at, CAST(timezone('UTC', s.captured_at) AS DATE) AS capture_date,
  CAST(hour(timezone('UTC', s.captured_at)) AS INTEGER) AS capture_hour,
  s.station_id, coalesce(d.station_key, 'UNKNOWN') AS station_key,
  CASE WHEN d.station_key IS NULL THEN '-1' ELSE d.region_id END AS region_id,
  CASE WHEN d.station_key IS NULL THEN 'Unknown' ELSE d.region_name END AS region_name,
  s.num_bikes_available, s.num_ebikes_available, s.num_docks_available, s.total_docks, d.capacity,
  CASE WHEN s.is_operational AND s.total_docks > 0 THEN
    CASE WHEN s.num_bikes_available >= 0
      THEN ((20000 * CAST(s.num_bikes_available AS HUGEINT) + s.total_docks) // (2 * s.total_docks)) / 10000.0
      ELSE -((20000 * CAST(-s.num_bikes_available AS HUGEINT) + s.total_docks) // (2 * s.total_docks)) / 10000.0
    END
  END AS bike_fill_rate,
  s.is_operational, s.is_empty, s.is_full, s.report_lag_seconds
FROM clean_status s
LEFT JOIN dim_station d
  ON d.station_key <> 'UNKNOWN' AND d.station_id = s.station_id
  AND d.valid_from <= s.captured_at AND (d.valid_to IS NULL OR s.captured_at < d.valid_to)

-- Clean status: the newest load per (station_id, captured_at), typed and flagged.
SELECT
  station_id, captured_at,
  num_bikes_available, num_ebikes_available, num_bikes_disabled, num_docks_available, num_docks_disabled,
  is_installed <> 0 AS is_installed,
  is_renting <> 0 AS is_renting,
  is_returning <> 0 AS is_returning,
  CASE WHEN last_reported BETWEEN -62135596800 AND 253402300799 THEN to_timestamp(last_reported) END AS last_reported_at,
  TRY_CAST(epoch_us(captured_at) // 1000000 - last_reported AS INTEGER) AS report_lag_seconds,
  num_bikes_available + num_bikes_disabled + num_docks_available + num_docks_disabled AS total_docks,
  (is_installed <> 0) AND (is_renting <> 0) AND (is_returning <> 0) AS is_operational,
  CASE WHEN (is_installed <> 0) AND (is_renting <> 0) AND (is_returning <> 0) THEN num_bikes_available = 0 END AS is_empty,
  CASE WHEN (is_installed <> 0) AND (is_renting <> 0) AND (is_returning <> 0) THEN num_docks_available = 0 END AS is_full,
  _rescued_data, _source_file, _ingested_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY station_id, captured_at
    ORDER BY _ingested_at DESC NULLS LAST, _source_file DESC NULLS LAST, _rescued_data DESC NULLS LAST,
             num_bikes_available DESC NULLS LAST, num_ebikes_available DESC NULLS LAST,
             num_bikes_disabled DESC NULLS LAST, num_docks_available DESC NULLS LAST,
             num_docks_disabled DESC NULLS LAST, is_installed DESC NULLS LAST, is_renting DESC NULLS LAST,
             is_returning DESC NULLS LAST, last_reported DESC NULLS LAST) AS rn
  FROM station_status_raw
) WHERE rn = 1

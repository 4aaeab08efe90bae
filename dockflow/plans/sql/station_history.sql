-- Type 2 history: islands of consecutive captures listing a station with equal tracked values.
SELECT station_id,
  first(station_name ORDER BY captured_at) AS station_name,
  first(short_name ORDER BY captured_at) AS short_name,
  first(latitude ORDER BY captured_at) AS latitude,
  first(longitude ORDER BY captured_at) AS longitude,
  first(capacity ORDER BY captured_at) AS capacity,
  first(region_id ORDER BY captured_at) AS region_id,
  first(station_type ORDER BY captured_at) AS station_type,
  first(has_kiosk ORDER BY captured_at) AS has_kiosk,
  min(captured_at) AS valid_from,
  last(next_capture ORDER BY captured_at) AS valid_to
FROM (
  SELECT *, sum(starts) OVER (PARTITION BY station_id ORDER BY captured_at ROWS UNBOUNDED PRECEDING) AS island
  FROM (
    SELECT r.*,
      CASE WHEN lag(capture_no) OVER w IS NULL OR lag(capture_no) OVER w <> capture_no - 1
        OR NOT (station_name IS NOT DISTINCT FROM lag(station_name) OVER w
            AND short_name IS NOT DISTINCT FROM lag(short_name) OVER w
            AND latitude IS NOT DISTINCT FROM lag(latitude) OVER w
            AND longitude IS NOT DISTINCT FROM lag(longitude) OVER w
            AND capacity IS NOT DISTINCT FROM lag(capacity) OVER w
            AND region_id IS NOT DISTINCT FROM lag(region_id) OVER w
            AND station_type IS NOT DISTINCT FROM lag(station_type) OVER w
            AND has_kiosk IS NOT DISTINCT FROM lag(has_kiosk) OVER w)
      THEN 1 ELSE 0 END AS starts
    FROM (
      SELECT c.*, k.capture_no, k.next_capture
      FROM station_information_captures c
      JOIN (SELECT captured_at, row_number() OVER (ORDER BY captured_at) AS capture_no,
                   lead(captured_at) OVER (ORDER BY captured_at) AS next_capture
            FROM (SELECT DISTINCT captured_at FROM station_information_captures)) k USING (captured_at)
    ) r
    WINDOW w AS (PARTITION BY station_id ORDER BY captured_at)
  )
)
GROUP BY station_id, island

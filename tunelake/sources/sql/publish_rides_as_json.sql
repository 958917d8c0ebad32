-- One message per ride line whose seven numbers are readable.
SELECT 'yellow_taxi_ride.json' AS topic, TRY_CAST(f[1] AS INT) AS key_vendorId, key_vendorId AS vendorId,
       TRY_CAST(f[4] AS INT) AS passenger_count, TRY_CAST(f[5] AS DOUBLE) AS trip_distance,
       TRY_CAST(f[8] AS INT) AS pickup_location, TRY_CAST(f[9] AS INT) AS dropoff_location,
       TRY_CAST(f[10] AS INT) AS payment_type, TRY_CAST(f[17] AS DOUBLE) AS total_amount,
       '2025-01-14 00:05:00' AS pickup_datetime
FROM (SELECT string_split(line, ',') AS f FROM ride_lines)
WHERE isfinite(trip_distance) AND isfinite(total_amount)
  AND list_bool_and([
      TRY_CAST(f[i] AS INT) IS NOT NULL AND regexp_full_match(f[i], '\s*[+-]?\d+\s*') FOR i IN [1, 4, 8, 9, 10]
  ])

-- Every message of the rides topic, parsed.
SELECT f['vendorId'].as_text AS vendorId, f['passenger_count'].as_int AS passenger_count,
       f['trip_distance'].as_double::FLOAT AS trip_distance, f['pickup_location'].as_int AS pickup_location,
       f['dropoff_location'].as_int AS dropoff_location, f['payment_type'].as_int AS payment_type,
       f['total_amount'].as_double::FLOAT AS total_amount,
       try_strptime(f['pickup_datetime'].as_text, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f'])
           AS pickup_datetime
FROM ${message_maps}
WHERE topic = 'yellow_taxi_ride.json'

-- Each drone-minute's readings as one list in series order (time, barometer, then the other fields, nulls first).
SELECT window_start, device_id, CAST(count(*) AS INTEGER) AS n_readings, min(barometric_reading) AS min_reading,
       list({'epoch_s': epoch_s, 'barometric_reading': barometric_reading, 'gyrometer_x': gyrometer_x,
             'gyrometer_y': gyrometer_y, 'wind_speed': wind_speed, 'latitude': latitude, 'longitude': longitude}
            ORDER BY epoch_s, barometric_reading, gyrometer_x NULLS FIRST, gyrometer_y NULLS FIRST,
                     wind_speed NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST) AS readings
FROM readings GROUP BY window_start, device_id

SELECT variable, station, ts, entity, value, lat, lon
FROM valid_readings

SELECT variable, year(as_time(observed_at))::INTEGER AS year,
    nullif(station_code, '') AS station_code,
    nullif(observed_at, '') AS observed_at,
    nullif(observed_value, '') AS observed_value,
    nullif(station_name, '') AS station_name,
    nullif(department, '') AS department,
    nullif(municipality, '') AS municipality,
    nullif(latitude, '') AS latitude,
    nullif(longitude, '') AS longitude,
    nullif(unit, '') AS unit
FROM raw_readings
WHERE department = 'SIERRALTA' AND year BETWEEN 2020 AND 2024

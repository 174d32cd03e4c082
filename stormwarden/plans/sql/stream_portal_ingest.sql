SELECT response_id, dataset, station_code AS station, as_time(observed_at) AS ts, as_entity(municipality) AS entity,
    as_number(observed_value) AS value, as_number(latitude) AS lat, as_number(longitude) AS lon
FROM scan_json_records
WHERE ts IS NOT NULL AND value IS NOT NULL

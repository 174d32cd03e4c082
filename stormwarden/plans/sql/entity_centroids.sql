WITH located AS (
    SELECT * FROM valid_readings WHERE entity IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
)
SELECT entity, avg(lat) AS lat, avg(lon) AS lon, count(*)::INTEGER AS n_variables, any_value(stations) AS n_stations
FROM (SELECT entity, avg(lat) AS lat, avg(lon) AS lon FROM located GROUP BY entity, variable)
JOIN (SELECT entity, count(DISTINCT station) AS stations FROM located GROUP BY entity) USING (entity)
GROUP BY entity

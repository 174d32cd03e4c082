SELECT *
FROM station_distances
WHERE distance_km < 100

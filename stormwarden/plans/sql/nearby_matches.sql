SELECT entity, source_entity, distance_km, row_number() OVER (ORDER BY distance_km, entity) AS rank
FROM nearest_station
WHERE match_level = 'nearby'

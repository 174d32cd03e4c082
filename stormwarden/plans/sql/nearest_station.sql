WITH closest AS (
    SELECT *
    FROM station_distances
    QUALIFY row_number() OVER (PARTITION BY entity ORDER BY round(distance_km, 6), source_entity) = 1
        AND distance_km < 100
)
SELECT entity,
    CASE WHEN presence = 'both' THEN 'direct' WHEN c.source_entity IS NULL THEN 'regional' ELSE 'nearby' END
        AS match_level,
    if(presence = 'both', entity, c.source_entity) AS source_entity,
    if(presence = 'both', 0, round(c.distance_km, 1)) AS distance_km
FROM entity_overlap
LEFT JOIN closest c USING (entity)
WHERE has_incidents

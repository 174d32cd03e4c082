SELECT a.entity, b.entity AS source_entity,
    2 * 6371 * asin(sqrt(least(1,
        pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
    ))) AS distance_km
FROM (
    SELECT entity, avg(lat) AS lat, avg(lon) AS lon
    FROM clean_incidents
    JOIN entity_overlap USING (entity)
    WHERE presence = 'incidents_only' AND lat IS NOT NULL AND lon IS NOT NULL
    GROUP BY entity
) a
JOIN entity_centroids b ON true

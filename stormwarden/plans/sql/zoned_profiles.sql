WITH coordinates AS (
    SELECT scope, entity, unnest(range(6)) AS axis,
        unnest([temp_mean, prec_mean, hum_mean, temp_std, prec_std, hum_std]) AS value
    FROM entity_profiles
),
scales AS (
    SELECT axis, avg(value) AS middle, if(max(value) - min(value) > 1e-11, stddev_pop(value), 1) AS unit
    FROM coordinates
    WHERE scope = 'train'
    GROUP BY axis
),
points AS (
    SELECT entity, list((value - middle) / unit ORDER BY axis) AS point
    FROM coordinates
    JOIN scales USING (axis)
    WHERE scope = 'all'
    GROUP BY entity
),
zones AS (
    SELECT zone_id, list((value - middle) / unit ORDER BY axis) AS centre
    FROM (
        SELECT zone_id, unnest(range(6)) AS axis,
            unnest([temp_normal, prec_normal, hum_normal, temp_spread, prec_spread, hum_spread]) AS value
        FROM climate_zones
    )
    JOIN scales USING (axis)
    GROUP BY zone_id
    HAVING bool_and(isfinite(value))
)
SELECT entity, point, zone_id, list_distance(point, centre) AS distance
FROM points, zones
QUALIFY row_number() OVER (PARTITION BY entity ORDER BY distance, zone_id) = 1

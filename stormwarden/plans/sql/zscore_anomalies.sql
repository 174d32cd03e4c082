WITH usual AS (
    SELECT variable, entity, avg(value) AS entity_mean,
        CASE WHEN count(*) > 1 THEN if(min(value) = max(value), 0, stddev_samp(value)) END AS entity_std
    FROM valid_readings
    GROUP BY variable, entity
)
SELECT variable, station, ts, entity, value, entity_mean, entity_std,
    if(entity_std > 0, (value - entity_mean) / entity_std, 0) AS z,
    abs(z) > 3 AS is_anomaly
FROM valid_readings
LEFT JOIN usual USING (variable, entity)

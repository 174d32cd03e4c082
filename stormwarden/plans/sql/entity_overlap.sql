SELECT entity,
    bool_or(source = 'temp') AS has_temp,
    bool_or(source = 'prec') AS has_prec,
    bool_or(source = 'hum') AS has_hum,
    bool_or(source = 'incidents') AS has_incidents,
    CASE WHEN NOT has_incidents THEN 'readings_only'
        WHEN has_temp OR has_prec OR has_hum THEN 'both'
        ELSE 'incidents_only' END AS presence
FROM (SELECT entity, variable AS source FROM valid_readings UNION SELECT entity, 'incidents' FROM clean_incidents)
WHERE entity IS NOT NULL
GROUP BY entity

WITH levels AS (
    SELECT 'incidents' AS subject, 'any' AS variable, match_level AS level, entity FROM enrich_incidents
    UNION ALL SELECT 'incidents', 'temp', temp_level, entity FROM enrich_incidents
    UNION ALL SELECT 'incidents', 'prec', prec_level, entity FROM enrich_incidents
    UNION ALL SELECT 'incidents', 'hum', hum_level, entity FROM enrich_incidents
    UNION ALL
    SELECT 'panel', variable,
        CASE WHEN n IS NOT NULL THEN 'direct' WHEN mean IS NOT NULL THEN 'regional' ELSE 'no_data' END, entity
    FROM panel_means
)
SELECT subject, variable, level, count(*) AS n, count(DISTINCT entity) AS n_entities,
    count(*) / if(subject = 'panel', (SELECT count(*) FROM label_panel), (SELECT count(*) FROM incident_reports))
        AS share
FROM levels
WHERE level IS NOT NULL
GROUP BY subject, variable, level

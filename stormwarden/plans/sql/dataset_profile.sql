WITH sizes AS (
    SELECT 'temp' AS source, count(*) AS n_raw FROM temperature_readings
    UNION ALL SELECT 'prec', count(*) FROM precipitation_readings
    UNION ALL SELECT 'hum', count(*) FROM humidity_readings
    UNION ALL SELECT 'incidents', count(*) FROM incident_reports
),
kept AS (
    SELECT variable AS source, ts, value, entity, station FROM valid_readings
    UNION ALL
    SELECT 'incidents', ts, severity, entity, NULL FROM clean_incidents
)
SELECT source, n_raw, count(value) AS n_kept, n_raw - count(value) AS n_dropped,
    min(ts) AS first_ts, max(ts) AS last_ts,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
    count(DISTINCT entity) AS n_entities,
    CASE WHEN source != 'incidents' THEN count(DISTINCT station) END AS n_stations
FROM sizes
LEFT JOIN kept USING (source)
GROUP BY source, n_raw

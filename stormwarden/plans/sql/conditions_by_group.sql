SELECT field, category, count(*) AS n_incidents,
    avg(temp_mean) AS temp_avg, count(temp_mean) AS temp_count,
    avg(prec_mean) AS prec_avg, count(prec_mean) AS prec_count,
    avg(hum_mean) AS hum_avg, count(hum_mean) AS hum_count
FROM (
    SELECT 'incident_type' AS field, incident_type AS category, * FROM enrich_incidents
    UNION ALL
    SELECT 'entity', entity, * FROM enrich_incidents
)
WHERE category IS NOT NULL
GROUP BY field, category

SELECT source, municipality AS spelling, as_entity(municipality) AS entity, count(*) AS n_rows
FROM (
    SELECT variable AS source, municipality FROM raw_readings
    UNION ALL
    SELECT 'incidents', municipality FROM incident_reports
)
WHERE municipality IS NOT NULL
GROUP BY source, municipality

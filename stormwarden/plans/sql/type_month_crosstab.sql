WITH typed AS (
    SELECT month(ts)::INTEGER AS month, incident_type, report_id
    FROM clean_incidents
    WHERE ts IS NOT NULL AND incident_type IS NOT NULL
)
SELECT month, incident_type, type_rank, count(report_id) AS n
FROM (SELECT DISTINCT month FROM typed)
JOIN common_types ON true
LEFT JOIN typed USING (month, incident_type)
GROUP BY ALL

SELECT incident_type, (row_number() OVER (ORDER BY count(*) DESC, incident_type))::INTEGER AS type_rank
FROM clean_incidents
WHERE incident_type IS NOT NULL
GROUP BY incident_type
QUALIFY type_rank <= 5

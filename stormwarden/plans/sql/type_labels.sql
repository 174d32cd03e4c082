SELECT incident_type, entity, period, split, (count(report_id) > 0)::INTEGER AS label
FROM temporal_split
JOIN common_types ON true
LEFT JOIN dated_incidents USING (incident_type, entity, period)
GROUP BY incident_type, entity, period, split

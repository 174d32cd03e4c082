SELECT entity, period, count(*) AS n_incidents, sum(severity) AS total_severity, max(published_at) AS last_published_at
FROM dated_incidents
JOIN (SELECT report_id, published_at FROM incident_reports) USING (report_id)
WHERE entity IS NOT NULL AND period IS NOT NULL
GROUP BY entity, period

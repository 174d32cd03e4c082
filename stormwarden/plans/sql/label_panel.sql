SELECT entity, period, count(report_id) AS n_incidents, (count(report_id) > 0)::INTEGER AS label
FROM entity_overlap
JOIN (SELECT DISTINCT period FROM monthly_entity_stats) ON true
LEFT JOIN dated_incidents USING (entity, period)
GROUP BY entity, period

SELECT model_name, period, l.level, count(*) FILTER (h.level = l.level) AS n_entities,
    period = max(period) OVER (PARTITION BY model_name) AS is_latest
FROM alert_history h
JOIN alert_levels l ON true
GROUP BY model_name, period, l.level

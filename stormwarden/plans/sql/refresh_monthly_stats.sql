WITH delivered AS (
    SELECT variable, entity, period, count(*) FILTER (published_at >= TIMESTAMP '2025-01-01') AS n_added
    FROM valid_readings
    GROUP BY variable, entity, period
)
SELECT *, CASE WHEN n_added = 0 THEN 'unchanged' WHEN n_added = n THEN 'inserted' ELSE 'updated' END AS status
FROM monthly_entity_stats
JOIN delivered USING (variable, entity, period)

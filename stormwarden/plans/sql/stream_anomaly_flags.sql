WITH baseline AS (
    SELECT variable, entity, avg(value) AS baseline_mean, stddev_samp(value) AS baseline_std
    FROM valid_readings
    WHERE published_at < TIMESTAMP '2024-01-01'
    GROUP BY variable, entity
    HAVING min(value) < max(value)
)
SELECT variable, station, ts, entity, published_at, value, baseline_mean, baseline_std,
    (value - baseline_mean) / baseline_std AS z
FROM valid_readings
JOIN baseline USING (variable, entity)
WHERE published_at >= TIMESTAMP '2024-01-01' AND abs(z) > 3

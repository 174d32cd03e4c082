WITH cells AS (
    SELECT * FROM fallback_join JOIN temporal_split USING (entity, period)
),
averages AS (
    SELECT scope, entity,
        avg(temp_mean) AS temp_mean, avg(prec_mean) AS prec_mean, avg(hum_mean) AS hum_mean,
        avg(temp_std) AS temp_std, avg(prec_std) AS prec_std, avg(hum_std) AS hum_std
    FROM (SELECT 'all' AS scope, * FROM cells UNION ALL SELECT 'train', * FROM cells WHERE period < cutoff)
    GROUP BY scope, entity
)
SELECT *
FROM averages
WHERE COLUMNS(*) IS NOT NULL

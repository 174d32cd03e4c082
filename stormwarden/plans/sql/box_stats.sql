WITH means AS (
    SELECT incident_type, unnest(['temp', 'prec', 'hum']) AS variable, unnest([temp_mean, prec_mean, hum_mean]) AS value
    FROM enrich_incidents
    JOIN common_types USING (incident_type)
),
fenced AS (
    SELECT *, quantile_cont(value, 0.25) OVER box AS q1, quantile_cont(value, 0.5) OVER box AS median,
        quantile_cont(value, 0.75) OVER box AS q3,
        value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM means
    WHERE value IS NOT NULL
    WINDOW box AS (PARTITION BY incident_type, variable)
)
SELECT incident_type, variable, count(*) AS n, q1, median, q3,
    least(q1, min(value) FILTER (inside)) AS whisker_low,
    greatest(q3, max(value) FILTER (inside)) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers
FROM fenced
GROUP BY incident_type, variable, q1, median, q3

SELECT grain, variable, entity, date_trunc('month', ts)::DATE AS period,
    avg(value) AS mean,
    CASE WHEN count(*) > 1 THEN if(min(value) = max(value), 0, stddev_samp(value)) END AS std,
    min(value) AS min,
    max(value) AS max,
    count(*) AS n,
    count(*) FILTER (is_anomaly) AS n_anomalies
FROM (
    SELECT 'entity' AS grain, * FROM zscore_anomalies WHERE entity IS NOT NULL
    UNION ALL
    SELECT 'region', * REPLACE (NULL AS entity) FROM zscore_anomalies
)
GROUP BY grain, variable, entity, period

SELECT variable, count(*) AS n, count(*) FILTER (is_anomaly) AS n_anomalies, 100 * n_anomalies / n AS "percent"
FROM zscore_anomalies
GROUP BY variable

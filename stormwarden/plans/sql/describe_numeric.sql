WITH numbers AS (
    SELECT variable AS measure, value FROM valid_readings
    UNION ALL SELECT 'families', families FROM clean_incidents
    UNION ALL SELECT 'homes_destroyed', homes_destroyed FROM clean_incidents
    UNION ALL SELECT 'homes_damaged', homes_damaged FROM clean_incidents
    UNION ALL SELECT 'injured', injured FROM clean_incidents
    UNION ALL SELECT 'dead', dead FROM clean_incidents
    UNION ALL SELECT 'severity', severity FROM clean_incidents
),
measures AS (
    SELECT unnest([
        'families', 'homes_destroyed', 'homes_damaged', 'injured', 'dead', 'severity', 'temp', 'prec', 'hum'
    ]) AS measure
)
SELECT measure, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.95) AS p95, max(value) AS max
FROM measures
LEFT JOIN numbers USING (measure)
GROUP BY measure

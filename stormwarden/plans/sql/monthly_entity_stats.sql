SELECT variable, entity, period,
    avg(value) AS mean,
    CASE WHEN count(*) > 1 THEN if(min(value) = max(value), 0, stddev_samp(value)) END AS std,
    min(value) AS min,
    max(value) AS max,
    count(*) AS n
FROM valid_readings
WHERE entity IS NOT NULL
GROUP BY variable, entity, period

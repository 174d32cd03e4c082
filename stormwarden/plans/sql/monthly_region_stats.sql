SELECT variable, period,
    avg(value) AS mean,
    CASE WHEN count(*) > 1 THEN if(min(value) = max(value), 0, stddev_samp(value)) END AS std,
    min(value) AS min,
    max(value) AS max
FROM valid_readings
GROUP BY variable, period

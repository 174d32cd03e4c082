SELECT variable, department, period,
    avg(value) AS mean,
    CASE WHEN count(*) > 1 THEN if(min(value) = max(value), 0, stddev_samp(value)) END AS std,
    min(value) AS min,
    max(value) AS max,
    count(*) AS n
FROM (SELECT variable, as_entity(department) AS department, period, value FROM valid_readings)
WHERE department IS NOT NULL
GROUP BY variable, department, period

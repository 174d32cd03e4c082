SELECT variable,
    count(*) FILTER (busy) AS n_incident_months,
    count(*) FILTER (NOT busy) AS n_quiet_months,
    avg(mean) FILTER (busy) AS incident_mean,
    avg(mean) FILTER (NOT busy) AS quiet_mean,
    incident_mean - quiet_mean AS difference,
    difference / nullif(stddev_samp(mean) FILTER (NOT busy), 0) AS effect
FROM (
    SELECT *, EXISTS (SELECT 1 FROM dated_incidents i WHERE i.period = r.period) AS busy
    FROM monthly_region_stats r
)
GROUP BY variable
HAVING n_incident_months > 0 AND n_quiet_months > 0

SELECT period,
    max(mean) FILTER (variable = 'temp') AS temp_mean,
    max(mean) FILTER (variable = 'prec') AS prec_mean,
    max(mean) FILTER (variable = 'hum') AS hum_mean,
    (SELECT count(*) FROM dated_incidents i WHERE i.period = r.period) AS n_incidents
FROM monthly_region_stats r
GROUP BY period
HAVING count(*) >= 2 AND count(*) = (SELECT count(DISTINCT variable) FROM monthly_region_stats)

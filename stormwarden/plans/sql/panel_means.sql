SELECT entity, period, 'temp' AS variable, temp_mean AS mean, temp_n AS n FROM fallback_join
UNION ALL
SELECT entity, period, 'prec' AS variable, prec_mean AS mean, prec_n AS n FROM fallback_join
UNION ALL
SELECT entity, period, 'hum' AS variable, hum_mean AS mean, hum_n AS n FROM fallback_join

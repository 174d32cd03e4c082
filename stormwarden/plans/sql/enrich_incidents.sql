SELECT report_id, i.entity, incident_type, i.period, match_level, source_entity, distance_km,
    coalesce(own_temp.mean, all_temp.mean) AS temp_mean,
    coalesce(own_temp.std, all_temp.std) AS temp_std,
    coalesce(own_temp.min, all_temp.min) AS temp_min,
    coalesce(own_temp.max, all_temp.max) AS temp_max,
    own_temp.n AS temp_n,
    coalesce(own_prec.mean, all_prec.mean) AS prec_mean,
    coalesce(own_prec.std, all_prec.std) AS prec_std,
    coalesce(own_prec.min, all_prec.min) AS prec_min,
    coalesce(own_prec.max, all_prec.max) AS prec_max,
    own_prec.n AS prec_n,
    coalesce(own_hum.mean, all_hum.mean) AS hum_mean,
    coalesce(own_hum.std, all_hum.std) AS hum_std,
    coalesce(own_hum.min, all_hum.min) AS hum_min,
    coalesce(own_hum.max, all_hum.max) AS hum_max,
    own_hum.n AS hum_n,
    CASE WHEN temp_n IS NOT NULL THEN match_level WHEN temp_mean IS NOT NULL THEN 'regional' ELSE 'no_data' END
        AS temp_level,
    CASE WHEN prec_n IS NOT NULL THEN match_level WHEN prec_mean IS NOT NULL THEN 'regional' ELSE 'no_data' END
        AS prec_level,
    CASE WHEN hum_n IS NOT NULL THEN match_level WHEN hum_mean IS NOT NULL THEN 'regional' ELSE 'no_data' END
        AS hum_level
FROM dated_incidents i
LEFT JOIN nearest_station s ON s.entity = i.entity
LEFT JOIN monthly_entity_stats own_temp
    ON own_temp.variable = 'temp' AND own_temp.entity = s.source_entity AND own_temp.period = i.period
LEFT JOIN monthly_region_stats all_temp ON all_temp.variable = 'temp' AND all_temp.period = i.period
LEFT JOIN monthly_entity_stats own_prec
    ON own_prec.variable = 'prec' AND own_prec.entity = s.source_entity AND own_prec.period = i.period
LEFT JOIN monthly_region_stats all_prec ON all_prec.variable = 'prec' AND all_prec.period = i.period
LEFT JOIN monthly_entity_stats own_hum
    ON own_hum.variable = 'hum' AND own_hum.entity = s.source_entity AND own_hum.period = i.period
LEFT JOIN monthly_region_stats all_hum ON all_hum.variable = 'hum' AND all_hum.period = i.period

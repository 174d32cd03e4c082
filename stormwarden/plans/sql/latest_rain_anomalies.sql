SELECT (row_number() OVER (ORDER BY round(prec_zscore, 9) DESC, entity))::INTEGER AS rank,
    entity, period, prec_mean, prec_zscore, prec_n IS NOT NULL AS has_own_readings, n_incidents, label
FROM feature_panel
WHERE period = (SELECT max(period) FROM feature_panel) AND prec_zscore IS NOT NULL
QUALIFY rank <= 20

WITH standings AS (
    SELECT entity, period,
        max(zscore) FILTER (variable = 'temp') AS temp_zscore, max(pct) FILTER (variable = 'temp') AS temp_pct,
        max(zscore) FILTER (variable = 'prec') AS prec_zscore, max(pct) FILTER (variable = 'prec') AS prec_pct,
        max(zscore) FILTER (variable = 'hum') AS hum_zscore, max(pct) FILTER (variable = 'hum') AS hum_pct
    FROM panel_zscore
    JOIN pct_rank USING (entity, period, variable)
    GROUP BY entity, period
)
SELECT cell.*,
    lag(temp_mean, 1) OVER history AS temp_lag1,
    lag(temp_mean, 2) OVER history AS temp_lag2,
    lag(temp_mean, 3) OVER history AS temp_lag3,
    avg(temp_mean) OVER (history ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS temp_roll3,
    avg(temp_mean) OVER (history ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS temp_roll6,
    temp_zscore, temp_pct,
    lag(prec_mean, 1) OVER history AS prec_lag1,
    lag(prec_mean, 2) OVER history AS prec_lag2,
    lag(prec_mean, 3) OVER history AS prec_lag3,
    avg(prec_mean) OVER (history ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS prec_roll3,
    avg(prec_mean) OVER (history ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS prec_roll6,
    prec_zscore, prec_pct,
    lag(hum_mean, 1) OVER history AS hum_lag1,
    lag(hum_mean, 2) OVER history AS hum_lag2,
    lag(hum_mean, 3) OVER history AS hum_lag3,
    avg(hum_mean) OVER (history ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS hum_roll3,
    avg(hum_mean) OVER (history ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS hum_roll6,
    hum_zscore, hum_pct,
    month(period)::INTEGER AS month,
    year(period)::INTEGER AS year,
    sin(2 * pi() * month(period) / 12) AS month_sin,
    cos(2 * pi() * month(period) / 12) AS month_cos,
    (month(period) IN (4, 5, 10, 11))::INTEGER AS wet_season,
    lag(label, 1, 0) OVER history AS label_lag1,
    lag(label, 2, 0) OVER history AS label_lag2
FROM fallback_join cell
JOIN standings USING (entity, period)
WINDOW history AS (PARTITION BY entity ORDER BY period)

WITH series AS (
    SELECT period, unnest(['temp_mean', 'prec_mean', 'hum_mean', 'n_incidents']) AS name,
        unnest([temp_mean, prec_mean, hum_mean, n_incidents]) AS value
    FROM align_monthly_series
)
SELECT a.name AS series_a, b.name AS series_b, count(*) AS n_months,
    CASE WHEN max(a.value) - min(a.value) > 1e-11 AND max(b.value) - min(b.value) > 1e-11
        THEN corr(a.value, b.value) END AS r
FROM series a
JOIN series b USING (period)
WHERE a.value IS NOT NULL AND b.value IS NOT NULL
GROUP BY a.name, b.name

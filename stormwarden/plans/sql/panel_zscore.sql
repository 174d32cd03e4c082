SELECT entity, period, variable, mean,
    (mean - avg(mean) OVER history)
        / if(max(mean) OVER history - min(mean) OVER history > 1e-11, stddev_samp(mean) OVER history, 1) AS zscore
FROM panel_means
WINDOW history AS (PARTITION BY entity, variable)

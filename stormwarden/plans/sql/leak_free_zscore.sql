SELECT entity, period, variable, mean, count(early) OVER history AS n_baseline,
    (mean - avg(early) OVER history)
        / if(max(early) OVER history - min(early) OVER history > 1e-11, stddev_samp(early) OVER history, 1) AS zscore
FROM (SELECT *, CASE WHEN period < (SELECT max(cutoff) FROM temporal_split) THEN mean END AS early FROM panel_means)
WINDOW history AS (PARTITION BY entity, variable)

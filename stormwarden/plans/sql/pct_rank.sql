SELECT entity, period, variable, mean,
    CASE WHEN mean IS NOT NULL THEN
        avg(place) OVER (PARTITION BY entity, variable, round(mean, 9))
            / count(mean) OVER (PARTITION BY entity, variable)
    END AS pct
FROM (SELECT *, row_number() OVER (PARTITION BY entity, variable ORDER BY mean NULLS LAST) AS place FROM panel_means)

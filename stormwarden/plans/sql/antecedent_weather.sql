WITH asked AS (
    SELECT report_id, unnest(['temp', 'prec', 'hum']) AS variable, entity, ts, source_entity, match_level
    FROM clean_incidents
    LEFT JOIN nearest_station USING (entity)
),
in_window AS (
    SELECT a.report_id, a.variable, r.value, coalesce(r.entity = a.source_entity, false) AS is_local
    FROM (SELECT *, ts::DATE - unnest([1, 2, 3, 4, 5, 6, 7]) AS day FROM asked) a
    JOIN valid_readings r ON r.variable = a.variable AND r.ts::DATE = a.day
    QUALIFY is_local = bool_or(is_local) OVER (PARTITION BY a.report_id, a.variable)
)
SELECT report_id, variable, entity, ts, source_entity,
    CASE WHEN bool_or(is_local) THEN any_value(match_level) WHEN count(value) > 0 THEN 'regional' ELSE 'no_data' END
        AS level,
    count(value) AS n, avg(value) AS mean, min(value) AS min, max(value) AS max
FROM asked
LEFT JOIN in_window USING (report_id, variable)
GROUP BY report_id, variable, entity, ts, source_entity

WITH totals AS (
    SELECT count(*) FILTER (presence = 'both') AS total_with_station,
        count(*) - total_with_station AS total_without_station,
        total_with_station / count(*) AS share_with_station
    FROM clean_incidents
    LEFT JOIN entity_overlap USING (entity)
),
busiest AS (
    SELECT entity, (row_number() OVER (ORDER BY count(*) DESC, entity))::INTEGER AS rank, count(*) AS n_incidents
    FROM clean_incidents
    WHERE entity IS NOT NULL
    GROUP BY entity
)
SELECT entity, rank, n_incidents, has_temp, has_prec, has_hum, totals.*
FROM busiest
JOIN entity_overlap USING (entity)
JOIN totals ON rank <= 15

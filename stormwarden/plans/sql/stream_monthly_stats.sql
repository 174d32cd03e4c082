SELECT *
FROM monthly_entity_stats

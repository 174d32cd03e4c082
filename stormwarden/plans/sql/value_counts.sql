SELECT field, category, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY field) AS share,
    row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, category) AS rank
FROM (
    SELECT 'authority' AS field, authority AS category FROM clean_incidents
    UNION ALL SELECT 'incident_type', incident_type FROM clean_incidents
    UNION ALL SELECT 'entity', entity FROM clean_incidents
)
WHERE category IS NOT NULL
GROUP BY field, category

SELECT 'month' AS grain, month(ts)::INTEGER AS bucket, count(*) AS n
FROM clean_incidents WHERE ts IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'year', year(ts)::INTEGER, count(*)
FROM clean_incidents WHERE ts IS NOT NULL GROUP BY 2

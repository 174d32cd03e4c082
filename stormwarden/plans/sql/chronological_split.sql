SELECT entity, period, label,
    CASE WHEN period >= cutoff THEN 'test'
        WHEN dense_rank() OVER (side ORDER BY period DESC) <= greatest(count(DISTINCT period) OVER side // 5, 1)
            THEN 'validation'
        ELSE 'train' END AS split,
    cutoff
FROM temporal_split
WINDOW side AS (PARTITION BY period < cutoff)

WITH usable AS (
    SELECT entity, period, label FROM fallback_join WHERE temp_mean IS NOT NULL
),
boundary AS (
    SELECT period AS cutoff
    FROM (SELECT DISTINCT period FROM usable)
    QUALIFY row_number() OVER (ORDER BY period) - 1 = count(*) OVER () * 4 // 5
)
SELECT entity, period, label,
    CASE WHEN period >= cutoff THEN 'test'
        WHEN row_number() OVER (side ORDER BY entity DESC, period DESC) <= greatest(count(*) OVER side // 5, 1)
            THEN 'validation'
        ELSE 'train' END AS split,
    cutoff
FROM usable, boundary
WINDOW side AS (PARTITION BY period < cutoff)

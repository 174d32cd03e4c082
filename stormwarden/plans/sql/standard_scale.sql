WITH cells AS (
    SELECT entity, period, split, cell.label, cell.* EXCLUDE (entity, period, n_incidents, label)
    FROM feature_panel cell
    JOIN temporal_split USING (entity, period)
),
filled AS (
    SELECT entity, period, split, label, coalesce(COLUMNS(* EXCLUDE (entity, period, split, label)), 0)::DOUBLE
    FROM cells
)
SELECT entity, period, split, label,
    (COLUMNS(* EXCLUDE (entity, period, split, label))
        - avg(COLUMNS(* EXCLUDE (entity, period, split, label))) FILTER (split = 'train') OVER ())
    / coalesce(nullif(
        round(stddev_pop(COLUMNS(* EXCLUDE (entity, period, split, label))) FILTER (split = 'train') OVER (), 13), 0
    ), 1)
FROM filled
WHERE EXISTS (SELECT 1 FROM filled WHERE split = 'train')

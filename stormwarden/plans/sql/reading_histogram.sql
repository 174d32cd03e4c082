WITH points AS (SELECT variable, value FROM valid_readings),
ranges AS (
    SELECT variable, count(*) AS total,
        min(value) - if(min(value) = max(value), 0.5, 0) AS low,
        max(value) + if(min(value) = max(value), 0.5, 0) AS high
    FROM points
    GROUP BY variable
),
bins AS (
    SELECT variable, total, bin::INTEGER AS bin,
        low + (high - low) * bin / 50 AS bin_start,
        low + (high - low) * (bin + 1) / 50 AS bin_end
    FROM ranges, range(50) numbers(bin)
)
SELECT b.variable, bin, bin_start, bin_end, count(value) AS n
FROM bins b
LEFT JOIN points p
    ON p.variable = b.variable AND value >= bin_start - 1e-9 AND (value < bin_end - 1e-9 OR bin = 49)
GROUP BY b.variable, bin, bin_start, bin_end, total

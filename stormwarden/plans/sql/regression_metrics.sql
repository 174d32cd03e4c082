SELECT target, split, count(*) AS n, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
    if(
        max(target_value) - min(target_value) > 1e-11,
        1 - sum(miss * miss) / (var_pop(target_value) * count(*)),
        (max(abs(miss)) <= 1e-11)::DOUBLE
    ) AS r2
FROM (SELECT *, current_value - target_value AS miss FROM lead_targets)
GROUP BY target, split

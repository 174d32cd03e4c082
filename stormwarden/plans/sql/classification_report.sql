WITH classes AS (
    SELECT model_name, line,
        sum(n) FILTER (actual = class AND predicted = class) AS correct,
        sum(n) FILTER (actual = class) AS support,
        coalesce(correct / nullif(sum(n) FILTER (predicted = class), 0), 0) AS p,
        coalesce(correct / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM confusion_matrix, (VALUES (0, 'negative'), (1, 'positive')) kinds(class, line)
    GROUP BY model_name, line
),
lines AS (
    SELECT model_name, line, p, r, f, support FROM classes
    UNION ALL
    SELECT model_name, 'macro', avg(p), avg(r), avg(f), sum(support) FROM classes GROUP BY model_name
    UNION ALL
    SELECT model_name, 'weighted', sum(p * support) / sum(support), sum(r * support) / sum(support),
        sum(f * support) / sum(support), sum(support)
    FROM classes
    GROUP BY model_name
)
SELECT model_name, line, p AS "precision", r AS recall, f AS f1, support::BIGINT AS support, accuracy
FROM lines
JOIN (SELECT model_name, sum(correct) / sum(support) AS accuracy FROM classes GROUP BY model_name) USING (model_name)

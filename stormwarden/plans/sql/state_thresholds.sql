WITH sorted AS (
    SELECT model_name, count(*) AS n, list(probability ORDER BY probability) AS scores,
        (n - 1) * 33 // 100 + 1 AS i, (n - 1) * 66 // 100 + 1 AS j
    FROM current_scores
    WHERE fold = 'train' AND probability IS NOT NULL
    GROUP BY model_name
)
SELECT model_name, n,
    scores[i] + (scores[least(i + 1, n)] - scores[i]) * ((n - 1) * 33 % 100 / 100) AS lower,
    scores[j] + (scores[least(j + 1, n)] - scores[j]) * ((n - 1) * 66 % 100 / 100) AS upper
FROM sorted

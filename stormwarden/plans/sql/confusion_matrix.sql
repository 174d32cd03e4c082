SELECT model_name, actual, predicted, threshold,
    count(*) FILTER (label = actual AND (probability >= threshold)::INTEGER = predicted) AS n
FROM label_scores s
JOIN best_threshold t USING (model_name)
JOIN (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(actual, predicted) ON true
WHERE s.fold = 'test' AND t.fold = 'validation' AND probability IS NOT NULL
GROUP BY model_name, actual, predicted, threshold

SELECT DISTINCT model_name, probability AS threshold,
    (sum(label) OVER above)::BIGINT AS tp,
    (sum(1 - label) OVER above)::BIGINT AS fp,
    tp / (tp + fp) AS "precision",
    tp / sum(label) OVER model AS recall,
    avg(label) OVER model AS baseline
FROM label_scores
WHERE fold = 'test' AND probability IS NOT NULL
WINDOW model AS (PARTITION BY model_name), above AS (PARTITION BY model_name ORDER BY probability DESC)
QUALIFY baseline > 0

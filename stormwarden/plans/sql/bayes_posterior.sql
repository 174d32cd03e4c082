SELECT * EXCLUDE (odds), odds / (1 + odds) AS posterior
FROM (
    SELECT model_name, entity, period, fold, s.label, probability, rarity_z, prec_zscore,
        probability / (1 - probability + 1e-8)
            * (1 + 0.15 * greatest(coalesce(rarity_z, 0), 0))
            * (1 + 0.10 * greatest(coalesce(prec_zscore, 0), 0)) AS odds
    FROM label_scores s
    LEFT JOIN rarity_score USING (entity)
    LEFT JOIN (SELECT entity, period, zscore AS prec_zscore FROM panel_zscore WHERE variable = 'prec')
        USING (entity, period)
)

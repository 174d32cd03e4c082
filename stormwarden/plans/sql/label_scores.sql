SELECT model_name, entity, period, fold, probability,
    (EXISTS (
        SELECT 1 FROM dated_incidents i WHERE i.entity = s.entity AND i.period = date_trunc('month', s.period)
    ))::INTEGER AS label
FROM current_scores s

SELECT dataset, slice_year, count(*) AS n_responses,
    count(*) FILTER (records IS NULL) AS n_failed,
    count(*) FILTER (len(records) = 0) AS n_empty,
    coalesce(sum(len(records)), 0)::BIGINT AS n_records,
    CASE WHEN n_failed > 0 THEN 'failed' WHEN n_records = 0 THEN 'empty' ELSE 'complete' END AS status
FROM parsed_responses
GROUP BY dataset, slice_year

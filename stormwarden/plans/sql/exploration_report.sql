SELECT 'incident_type' AS section, category AS key1, '' AS key2, n::DOUBLE AS figure
FROM value_counts WHERE field = 'incident_type'
UNION ALL SELECT 'top_entity', category, '', n FROM value_counts WHERE field = 'entity' AND rank <= 15
UNION ALL SELECT grain, bucket::VARCHAR, '', n FROM seasonality_trend
UNION ALL SELECT 'type_month', incident_type, month::VARCHAR, n FROM type_month_crosstab
UNION ALL SELECT 'histogram', variable, bin::VARCHAR, n FROM reading_histogram
UNION ALL SELECT 'correlation', series_a, series_b, r FROM correlation_matrix

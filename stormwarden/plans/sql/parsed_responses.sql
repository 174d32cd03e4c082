WITH arrays AS (
    SELECT *, if(json_valid(payload), payload, 'null') AS document
    FROM portal_responses
)
SELECT response_id, dataset, slice_year,
    CASE WHEN json_type(document) = 'ARRAY'
        AND len(list_filter(json_type(document, '$[*]'), lambda kind: kind != 'OBJECT')) = 0
        THEN json_extract(document, '$[*]') END AS records
FROM arrays

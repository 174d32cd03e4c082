SELECT report_id,
    nullif(occurred_at, '') AS occurred_at,
    nullif(municipality, '') AS municipality,
    nullif(incident_type, '') AS incident_type,
    as_code(authority) AS authority,
    nullif(families, '') AS families,
    nullif(homes_destroyed, '') AS homes_destroyed,
    nullif(homes_damaged, '') AS homes_damaged,
    nullif(injured, '') AS injured,
    nullif(dead, '') AS dead,
    nullif(latitude, '') AS latitude,
    nullif(longitude, '') AS longitude,
    nullif(remarks, '') AS remarks
FROM incident_reports
WHERE as_code(authority) IN ('CAS', 'CDMB')

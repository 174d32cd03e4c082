SELECT (row_number() OVER (ORDER BY severity DESC, report_id))::INTEGER AS rank, * EXCLUDE (authority, lat, lon)
FROM clean_incidents
QUALIFY rank <= 10

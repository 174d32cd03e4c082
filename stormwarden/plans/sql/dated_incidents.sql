SELECT *, date_trunc('month', ts)::DATE AS period
FROM clean_incidents

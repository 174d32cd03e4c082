SELECT 'temp' AS variable, * FROM temperature_readings
UNION ALL BY NAME
SELECT 'prec' AS variable, * FROM precipitation_readings
UNION ALL BY NAME
SELECT 'hum' AS variable, * FROM humidity_readings

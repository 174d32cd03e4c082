SELECT entity, zone_id, distance, (distance - avg(distance) OVER ()) / (stddev_pop(distance) OVER () + 1e-8) AS rarity_z
FROM zoned_profiles

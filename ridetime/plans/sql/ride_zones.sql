-- Home and the park. Where they overlap home wins, and it also sorts first.
SELECT zone, lat, lon, radius_m FROM geo_zones WHERE zone = 'home'
UNION ALL
SELECT 'park', -23.5874, -46.6576, 1500

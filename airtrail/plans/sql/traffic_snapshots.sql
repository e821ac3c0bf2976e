-- uses: decoded, usable_points
SELECT icao24, ts AS snapshot_ts, lat AS latitude, lon AS longitude, altitude, 0 AS age_s FROM usable_points WHERE ts % 300 = 0
UNION ALL
SELECT icao24, m, lat0 + (lat - lat0) * (m - ts0) / (ts - ts0), lon0 + (lon - lon0) * (m - ts0) / (ts - ts0),
       altitude0 + (altitude - altitude0) * (m - ts0) / (ts - ts0), m - ts0
FROM (SELECT *, unnest(generate_series((ts0 // 300 + 1) * 300, ts - 1, 300)) AS m FROM pairs WHERE ts - ts0 <= 1200)

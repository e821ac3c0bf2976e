-- uses: decoded
SELECT CAST(to_timestamp("timestamp") AT TIME ZONE 'UTC' AS DATE) AS day, origin_country,
       count(*) AS n_reports, count(DISTINCT icao24) AS n_aircraft
FROM stored WHERE "timestamp" IS NOT NULL GROUP BY 1, 2

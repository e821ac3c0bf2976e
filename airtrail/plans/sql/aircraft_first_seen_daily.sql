-- uses: decoded, merged_dimension
SELECT CAST(arrival AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_new,
       min(aircraft_id) AS min_id, max(aircraft_id) AS max_id
FROM added GROUP BY 1

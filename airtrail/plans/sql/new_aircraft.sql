-- uses: decoded, merged_dimension
SELECT a.aircraft_id, a.transponder_hex, a.origin_country, a.arrival AS first_arrival,
       (SELECT count(*) FROM stored s WHERE s.icao24 = a.icao24) AS n_reports
FROM added a

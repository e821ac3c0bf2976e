-- uses: decoded
WITH c AS (SELECT icao24, count(*) AS n_reports FROM stored GROUP BY icao24)
SELECT CAST(row_number() OVER (ORDER BY n_reports DESC, icao24) AS INTEGER) AS rank, icao24, n_reports,
       n_reports / (SELECT sum(n_reports) FROM c) AS share
FROM c ORDER BY n_reports DESC, icao24 LIMIT 20

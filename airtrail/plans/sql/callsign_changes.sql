-- uses: decoded
WITH c AS (SELECT * FROM stored WHERE norm_callsign IS NOT NULL AND norm_callsign <> ''),
sets AS (SELECT icao24, list_sort(list(DISTINCT norm_callsign)) AS callsigns FROM c GROUP BY icao24),
lastc AS (SELECT icao24, norm_callsign AS last_callsign FROM c
          QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY arrival DESC, "partition" DESC, "offset" DESC) = 1)
SELECT icao24, CAST(len(callsigns) AS BIGINT) AS n_callsigns, callsigns, last_callsign
FROM sets JOIN lastc USING (icao24) WHERE len(callsigns) >= 2

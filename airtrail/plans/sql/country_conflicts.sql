-- uses: decoded
WITH sets AS (SELECT icao24, list_sort(list(DISTINCT origin_country) FILTER (WHERE origin_country IS NOT NULL)) AS countries
              FROM stored GROUP BY icao24),
firstc AS (SELECT icao24, origin_country AS first_country FROM stored
           QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY arrival, "partition", "offset") = 1)
SELECT icao24, CAST(len(countries) AS BIGINT) AS n_countries, countries, first_country
FROM sets JOIN firstc USING (icao24) WHERE len(countries) >= 2

-- Distinct messages decoded with JSON kinds enforced, and each one's first fault.
msg AS (
  SELECT "partition", "offset", "timestamp" AS arrival, decode(value) AS txt
  FROM (SELECT *, row_number() OVER (PARTITION BY "partition", "offset") AS copy_no
        FROM position_messages)
  WHERE copy_no = 1
),
obj AS (
  SELECT *, CASE WHEN coalesce(json_valid(txt), false) THEN json_type(CASE WHEN coalesce(json_valid(txt), false) THEN txt ELSE '0' END) = 'OBJECT' ELSE false END AS parsable FROM msg
),
safe AS (
  SELECT "partition", "offset", arrival, parsable, CASE WHEN parsable THEN txt ELSE '{}' END AS txt FROM obj
),
dec AS (
  SELECT "partition", "offset", arrival, parsable,
    CASE WHEN parsable AND json_type(txt, '$.icao24') = 'VARCHAR' THEN txt ->> '$.icao24'
         WHEN parsable AND json_type(txt, '$.icao24') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(txt -> '$.icao24' AS VARCHAR) END AS icao24,
    CASE WHEN parsable AND json_type(txt, '$.callsign') = 'VARCHAR' THEN txt ->> '$.callsign'
         WHEN parsable AND json_type(txt, '$.callsign') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(txt -> '$.callsign' AS VARCHAR) END AS callsign,
    CASE WHEN parsable AND json_type(txt, '$.origin_country') = 'VARCHAR' THEN txt ->> '$.origin_country'
         WHEN parsable AND json_type(txt, '$.origin_country') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(txt -> '$.origin_country' AS VARCHAR) END AS origin_country,
    CASE WHEN parsable AND json_type(txt, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(txt ->> '$.longitude' AS DOUBLE) END AS longitude,
    CASE WHEN parsable AND json_type(txt, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(txt ->> '$.latitude' AS DOUBLE) END AS latitude,
    CASE WHEN parsable AND json_type(txt, '$.altitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(txt ->> '$.altitude' AS DOUBLE) END AS altitude,
    CASE WHEN parsable AND json_type(txt, '$.velocity') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(txt ->> '$.velocity' AS DOUBLE) END AS velocity,
    CASE WHEN parsable AND json_type(txt, '$.true_track') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(txt ->> '$.true_track' AS DOUBLE) END AS true_track,
    CASE WHEN parsable AND json_type(txt, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN CAST(txt ->> '$.timestamp' AS BIGINT) END AS "timestamp"
  FROM safe
),
decoded AS (
  SELECT *, velocity * 3.6 AS velocity_kmh,
    latitude IS NOT NULL AND longitude IS NOT NULL AS accepted,
    CASE WHEN callsign IS NULL OR callsign = '' THEN NULL
         ELSE regexp_replace(callsign, '^[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS norm_callsign
  FROM dec
),
faults AS (
  SELECT *,
    CASE WHEN NOT parsable THEN 'unparsable'
         WHEN NOT accepted THEN 'no_position'
         WHEN icao24 IS NULL THEN 'no_icao24'
         WHEN length(icao24) > 24 OR length(rtrim(origin_country, ' ')) > 100 OR length(norm_callsign) > 20 THEN 'too_long'
    END AS reason
  FROM decoded
),
stored AS (
  SELECT * FROM faults WHERE reason IS NULL
)

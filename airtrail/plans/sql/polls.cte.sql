-- Distinct polls with their outcome, and their state vectors typed slot by slot.
p1 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY poll_id) AS copy_no FROM poll_responses)
  WHERE copy_no = 1
),
p2 AS (
  SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN body END AS jbody FROM p1
),
p3 AS (
  SELECT *, CASE WHEN jbody IS NOT NULL THEN json_type(coalesce(jbody, '0')) = 'OBJECT' ELSE false END AS is_object
  FROM p2
),
p4 AS (
  SELECT *, CASE WHEN is_object THEN json_type(coalesce(jbody, '{}'), '$.states') END AS states_type FROM p3
),
polls AS (
  SELECT poll_id, polled_at, status_code, jbody, states_type,
    CASE WHEN status_code IS NULL OR status_code <> 200 THEN 'status'
         WHEN NOT is_object THEN 'body'
         WHEN states_type IS DISTINCT FROM 'ARRAY' OR json_array_length(CASE WHEN states_type = 'ARRAY' THEN jbody ELSE '{"states":[]}' END, '$.states') = 0 THEN 'no_states'
         ELSE 'ok' END AS outcome
  FROM p4
),
vec AS (
  SELECT p.poll_id, p.polled_at, CAST(g.i AS INTEGER) AS pos,
         json_extract(p.jbody, '$.states[' || g.i || ']') AS v
  FROM polls p, LATERAL generate_series(0, CAST(json_array_length(p.jbody, '$.states') AS BIGINT) - 1) AS g(i)
  WHERE p.outcome = 'ok'
),
vec2 AS (
  SELECT *, coalesce(json_type(v) = 'ARRAY' AND json_array_length(v) >= 11, false) AS valid FROM vec
),
slots AS (
  SELECT poll_id, polled_at, pos, valid,
    CASE WHEN json_type(v, '$[0]') = 'VARCHAR' THEN v ->> '$[0]' WHEN json_type(v, '$[0]') IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(v -> '$[0]' AS VARCHAR) END AS icao24,
    CASE WHEN json_type(v, '$[1]') = 'VARCHAR' THEN v ->> '$[1]' WHEN json_type(v, '$[1]') IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(v -> '$[1]' AS VARCHAR) END AS raw_callsign,
    CASE WHEN json_type(v, '$[2]') = 'VARCHAR' THEN v ->> '$[2]' WHEN json_type(v, '$[2]') IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(v -> '$[2]' AS VARCHAR) END AS origin_country,
    CASE WHEN json_type(v, '$[3]') IN ('BIGINT','UBIGINT') THEN CAST(v ->> '$[3]' AS BIGINT) END AS "timestamp",
    CASE WHEN json_type(v, '$[5]') IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(v ->> '$[5]' AS DOUBLE) END AS longitude,
    CASE WHEN json_type(v, '$[6]') IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(v ->> '$[6]' AS DOUBLE) END AS latitude,
    CASE WHEN json_type(v, '$[7]') IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(v ->> '$[7]' AS DOUBLE) END AS altitude,
    CASE WHEN json_type(v, '$[9]') IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(v ->> '$[9]' AS DOUBLE) END AS velocity,
    CASE WHEN json_type(v, '$[10]') IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(v ->> '$[10]' AS DOUBLE) END AS true_track
  FROM vec2
),
states AS (
  SELECT *, CASE WHEN raw_callsign IS NULL OR raw_callsign = '' THEN NULL
                 ELSE regexp_replace(raw_callsign, '^[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS callsign
  FROM slots
),
pub AS (
  SELECT * FROM states
  WHERE valid AND longitude IS NOT NULL AND latitude IS NOT NULL AND longitude <> 0 AND latitude <> 0
),
counts AS (
  SELECT p.poll_id, p.polled_at, p.status_code, p.outcome,
    CASE WHEN p.status_code = 200 AND p.states_type = 'ARRAY' THEN json_array_length(p.jbody, '$.states') ELSE 0 END AS n_states,
    (SELECT count(*) FROM pub WHERE pub.poll_id = p.poll_id) AS n_published
  FROM polls p
)

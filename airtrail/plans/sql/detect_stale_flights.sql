SELECT aircraft_ref_id, callsign, last_contact_ts,
       (SELECT max(last_contact_ts) FROM live_status) - last_contact_ts AS silent_s
FROM live_status
WHERE last_contact_ts IS NOT NULL AND (SELECT max(last_contact_ts) FROM live_status) - last_contact_ts > 1200

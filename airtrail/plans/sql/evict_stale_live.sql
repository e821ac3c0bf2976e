SELECT * FROM live_status
WHERE last_contact_ts IS NULL OR (SELECT max(last_contact_ts) FROM live_status) - last_contact_ts <= 1200

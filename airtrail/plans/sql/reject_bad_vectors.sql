-- uses: polls
SELECT poll_id, CAST(NULL AS INTEGER) AS pos, outcome AS reason FROM polls WHERE outcome <> 'ok'
UNION ALL
SELECT poll_id, pos, 'short_vector' FROM vec2 WHERE NOT valid

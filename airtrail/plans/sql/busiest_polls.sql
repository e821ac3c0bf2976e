-- uses: polls
SELECT CAST(row_number() OVER (ORDER BY n_published DESC, poll_id) AS INTEGER) AS rank, poll_id, polled_at, n_published
FROM counts ORDER BY n_published DESC, poll_id LIMIT 10

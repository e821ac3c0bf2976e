-- uses: polls
SELECT poll_id, polled_at, status_code, CAST(n_states AS BIGINT) AS n_states, n_published FROM counts

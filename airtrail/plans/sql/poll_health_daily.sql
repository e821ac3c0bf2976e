-- uses: polls
SELECT CAST(polled_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_polls,
  count(*) FILTER (WHERE outcome = 'ok') AS n_ok,
  count(*) FILTER (WHERE outcome = 'no_states') AS n_empty,
  count(*) FILTER (WHERE outcome = 'body') AS n_bad_body,
  count(*) FILTER (WHERE status_code = 429) AS n_rate_limited,
  count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS n_server_error,
  count(*) FILTER (WHERE status_code IS NULL) AS n_failed,
  CAST(sum(n_states) AS BIGINT) AS n_states, CAST(sum(n_published) AS BIGINT) AS n_published
FROM counts GROUP BY 1

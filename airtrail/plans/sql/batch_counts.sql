-- uses: decoded
SELECT to_timestamp(floor(floor(epoch_us(arrival) / 1000000) / 180) * 180) AS batch_start,
       count(*) FILTER (WHERE accepted) AS received, count(*) FILTER (WHERE reason IS NULL) AS stored
FROM faults GROUP BY 1 HAVING count(*) FILTER (WHERE accepted) > 0

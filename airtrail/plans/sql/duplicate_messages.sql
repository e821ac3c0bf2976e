-- uses: decoded
WITH m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY "partition", "offset") AS copy_no
                          FROM position_messages) WHERE copy_no = 1 AND value IS NOT NULL)
SELECT decode(value) AS value, count(*) AS n_messages,
       arg_min("partition", ("timestamp", "partition", "offset")) AS first_partition,
       arg_min("offset", ("timestamp", "partition", "offset")) AS first_offset
FROM m GROUP BY value HAVING count(*) >= 2

-- uses: decoded
SELECT "partition", "offset", reason FROM faults WHERE reason IS NOT NULL

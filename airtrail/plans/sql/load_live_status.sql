-- uses: decoded, merged_dimension
SELECT * FROM merged_live

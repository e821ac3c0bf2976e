-- uses: decoded, merged_dimension
SELECT aircraft_id, transponder_hex, origin_country, created_at FROM merged_dim

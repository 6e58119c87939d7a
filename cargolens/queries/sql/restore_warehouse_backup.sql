-- uses: star_sizes
SELECT *, 0::BIGINT AS differing_rows FROM star_sizes

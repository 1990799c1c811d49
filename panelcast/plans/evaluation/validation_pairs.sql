-- uses: scored_pairs
SELECT * EXCLUDE (split) FROM scored_pairs WHERE split = 'validation'

-- uses: all_openings
SELECT * FROM all_openings

-- uses: nearest
SELECT * FROM nearest

-- uses: exposure_cube
SELECT * FROM exposure_cube

-- uses: audience
SELECT * FROM audience

-- The standing offers of eligible sellers, each once.
-- uses: paired_offers
SELECT DISTINCT * EXCLUDE (segment) FROM paired_offers

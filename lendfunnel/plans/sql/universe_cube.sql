-- uses: universe_offers, universe_originations
SELECT site, month, coalesce(COLUMNS('^all_.*'), 0) AS '\0'
FROM universe_offers
FULL JOIN universe_originations USING (site, month)

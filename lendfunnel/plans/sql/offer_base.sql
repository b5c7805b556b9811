-- uses: promoted_offers
SELECT DISTINCT ON (cust_id, site, product, month)
       offer_id, cust_id, site, product, month, created_date, user_status, amount_lc, amount_usd
FROM promoted_offers
ORDER BY created_date DESC, offer_id DESC

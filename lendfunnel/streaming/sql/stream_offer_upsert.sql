-- uses: promoted_offers
SELECT DISTINCT ON (cust_id, site, product, month)
       cust_id, site, product, month, offer_id, created_date, amount_usd,
       count(*) OVER (PARTITION BY cust_id, site, product, month) - 1 AS superseded
FROM promoted_offers
ORDER BY created_date DESC, offer_id DESC

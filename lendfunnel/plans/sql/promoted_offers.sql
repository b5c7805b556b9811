-- uses: campaign_sites, campaign_products, campaign_days
SELECT offers.*, month
FROM offers
JOIN campaign_sites USING (site)
JOIN campaign_products USING (product)
JOIN campaign_days ON day = created_date
WHERE is_duplicate = 0

-- uses: campaign_sites, campaign_products, campaign_days
SELECT credits.*, month
FROM credits
JOIN campaign_sites USING (site)
JOIN campaign_products USING (product)
JOIN campaign_days ON day = created_date

-- uses: campaign_sites, campaign_products, campaign_days
SELECT cust_id, site, product, click_date, month, loaded_ts
FROM card_clicks
JOIN campaign_sites USING (site)
JOIN campaign_products ON card_key = 'card_' || product
JOIN campaign_days ON day = click_date
WHERE cust_id IS NOT NULL

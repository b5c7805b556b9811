-- uses: live_offer_days, campaign_sites, campaign_days
SELECT site, family, day AS live_date, count(cust_id) AS live_sellers
FROM (FROM campaign_sites, campaign_days, unnest(['express', 'consumer']) AS t(family))
LEFT JOIN live_offer_days USING (site, family, day)
GROUP BY ALL

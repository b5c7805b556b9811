-- uses: eligible_pairs, campaign_sites
SELECT DISTINCT cust_id, site, month_id
FROM eligible_pairs
JOIN campaign_sites USING (site)

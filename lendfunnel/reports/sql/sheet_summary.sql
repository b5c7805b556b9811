-- uses: monthly_slices, campaign_sites, campaign_products
WITH lines(section, label, line_site, line_product) AS (
    SELECT unnest(['overall', 'product', 'site']), 'Total', NULL, 'ALL'
    UNION ALL SELECT 'product', product, NULL, product FROM campaign_products
    UNION ALL SELECT 'site', site, site, 'ALL' FROM campaign_sites
)
SELECT site_filter, month AS month_filter, section, label, offered, originated,
       coalesce((20000 * originated + offered) // nullif(2 * offered, 0) / 100, 0) AS cvr,
       offer_usd, credit_usd
FROM (SELECT DISTINCT site AS site_filter FROM monthly_slices), lines, monthly_slices
WHERE site = coalesce(line_site, site_filter) AND product = line_product

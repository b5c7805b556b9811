-- uses: monthly_dashboard, campaign_sites, campaign_products
WITH best AS (
    SELECT DISTINCT ON (s.site, s.month, s.product) s.site, s.month, s.product,
           o.site AS best_site, if(s.site IN (o.site, 'ALL'), o.cvr, 0) AS best_cvr
    FROM monthly_dashboard s
    JOIN monthly_dashboard o USING (month, product)
    JOIN campaign_sites k ON k.site = o.site
    ORDER BY best_cvr DESC, site_no
), top AS (
    SELECT DISTINCT ON (s.site, s.month, s.product) s.site, s.month, s.product,
           o.product AS top_product,
           if(s.product IN (o.product, 'ALL'), o.originated, 0) AS top_originated, s.credit_usd
    FROM monthly_dashboard s
    JOIN monthly_dashboard o USING (site, month)
    JOIN campaign_products k ON k.product = o.product
    ORDER BY top_originated DESC, product_no
)
SELECT * FROM best NATURAL JOIN top

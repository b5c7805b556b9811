-- uses: cohort_dashboard, campaign_sites, campaign_products
WITH best AS (
    SELECT DISTINCT ON (s.site, month, product, segment, entity_type)
           s.site, month, product, segment, entity_type,
           o.site AS best_site, if(s.site IN (o.site, 'ALL'), o.cvr, 0) AS best_cvr
    FROM cohort_dashboard s
    JOIN cohort_dashboard o USING (month, product, segment, entity_type)
    JOIN campaign_sites k ON k.site = o.site
    ORDER BY best_cvr DESC, site_no
), top AS (
    SELECT DISTINCT ON (site, month, s.product, segment, entity_type)
           site, month, s.product, segment, entity_type, o.product AS top_product,
           if(s.product IN (o.product, 'ALL'), o.originated, 0) AS top_originated, s.credit_usd
    FROM cohort_dashboard s
    JOIN cohort_dashboard o USING (site, month, segment, entity_type)
    JOIN campaign_products k ON k.product = o.product
    ORDER BY top_originated DESC, product_no
)
SELECT * FROM best NATURAL JOIN top

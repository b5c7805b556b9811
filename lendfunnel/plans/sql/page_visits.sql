-- Visits in the navigation log, once per product that the page serves. Ids stay text.
-- uses: campaign_sites, campaign_days
WITH pages AS (
    SELECT product, '/' || product || '/' || page AS path
    FROM unnest(['fixed_term', 'sales_pct', 'express']) AS p(product),
         unnest(['error', 'hub', 'amount_input', 'simulation', 'term_selection',
                 'payments_detail', 'accept', 'congrats']) AS l(page)
    WHERE (product, page) <> ('express', 'hub')
    UNION ALL
    SELECT 'sales_pct', '/fixed_term/hub'
)
SELECT cust_id, site, product, nav_date AS visit_date, month, step, path
FROM nav_steps
JOIN pages USING (path)
JOIN campaign_sites USING (site)
JOIN campaign_days ON day = nav_date
WHERE cust_id IS NOT NULL

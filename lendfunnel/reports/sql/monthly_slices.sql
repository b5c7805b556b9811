-- The monthly and exposure cubes summed for every choice of site, month and product.
-- uses: monthly_cube, exposure_cube, campaign_sites, campaign_products
WITH choices AS (
    FROM (SELECT site FROM campaign_sites UNION SELECT 'ALL'),
         (SELECT strftime(month, '%Y-%m') AS month FROM monthly_cube UNION SELECT 'ALL'),
         (SELECT product FROM campaign_products UNION SELECT 'ALL')
), funnel AS (
    SELECT s.*,
           coalesce(sum(offered), 0)::BIGINT AS offered,
           coalesce(sum(offered) FILTER (step >= 2), 0)::BIGINT AS simulator,
           coalesce(sum(offered) FILTER (step >= 4), 0)::BIGINT AS review,
           coalesce(sum(originated), 0)::BIGINT AS originated,
           coalesce(sum(offer_usd), 0)::BIGINT AS offer_usd,
           coalesce(sum(credit_usd), 0)::BIGINT AS credit_usd,
           coalesce(sum(originated) FILTER (user_status IN ('1', 'NEW')), 0)::BIGINT
               AS new_originated,
           coalesce(sum(originated) FILTER (ifnull(user_status, '0') IN ('0', 'OLD')), 0)::BIGINT
               AS old_originated
    FROM choices s
    LEFT JOIN monthly_cube c
           ON s.site IN (c.site, 'ALL') AND s.product IN (c.product, 'ALL')
          AND s.month IN (strftime(c.month, '%Y-%m'), 'ALL')
    GROUP BY ALL
), site_months AS (
    SELECT s.*, if(s.product = 'ALL', max(views_all), sum(views)) AS views,
           sum(clicks) AS clicks, sum(views_all) AS views_all
    FROM choices s
    LEFT JOIN exposure_cube c
           ON s.site IN (c.site, 'ALL') AND s.product IN (c.product, 'ALL')
          AND s.month IN (strftime(c.month, '%Y-%m'), 'ALL')
    GROUP BY s.site, s.month, s.product, c.site, c.month
)
SELECT funnel.*,
       coalesce(sum(views), 0)::BIGINT AS views,
       coalesce(sum(clicks), 0)::BIGINT AS clicks,
       coalesce(sum(views_all), 0)::BIGINT AS views_all
FROM funnel
JOIN site_months USING (site, month, product)
GROUP BY ALL

-- uses: campaign_sites, campaign_products, campaign_days, click_days, audience
-- uses: page_visits, application_visits, touched_credits
WITH visits AS (
    SELECT cust_id, site, product, visit_date, step FROM page_visits
    UNION ALL
    SELECT cust_id::VARCHAR, site, product, visit_date, step
    FROM application_visits WHERE product = 'seller_line'
), reached AS (
    SELECT cust_id::VARCHAR AS cust_id, site, product, 'clicked' AS stage, click_date AS day
    FROM click_days
    UNION SELECT cust_id::VARCHAR, site, product, 'touched', touch_date FROM audience
    UNION SELECT cust_id, site, product, 'simulator', visit_date FROM visits WHERE step >= 2
    UNION SELECT cust_id, site, product, 'review', visit_date FROM visits WHERE step >= 4
    UNION SELECT cust_id::VARCHAR, site, product, 'originated', created_date FROM touched_credits
), daily AS (
    SELECT site, product, stage, day, count(cust_id) AS sellers
    FROM (
        FROM campaign_sites, campaign_products, campaign_days,
             unnest(['clicked', 'touched', 'simulator', 'review', 'originated']) AS s(stage)
    )
    LEFT JOIN reached USING (site, product, stage, day)
    GROUP BY ALL
), compared AS (
    SELECT d.site, d.product, d.stage, d.day AS activity_date, d.sellers,
           CASE WHEN count(e.day) = 4 THEN median(e.sellers) END AS expected
    FROM daily d
    LEFT JOIN daily e ON (e.site, e.product, e.stage) = (d.site, d.product, d.stage)
                     AND d.day - e.day IN (7, 14, 21, 28)
    GROUP BY ALL
)
SELECT *, CASE WHEN expected - sellers >= 10 AND sellers < expected / 2 THEN 'drop'
               WHEN sellers - expected >= 10 AND sellers > expected * 2 THEN 'spike' END AS alert
FROM compared

-- uses: campaign_sites, campaign_products, campaign_days, touched_credits
WITH lent AS (
    SELECT credits.*, month
    FROM credits
    JOIN campaign_sites USING (site)
    JOIN campaign_days ON day = created_date
    WHERE cust_id IS NOT NULL AND status NOT IN ('CANCELLED', 'ANNULLED', 'PENDING')
), entries AS (
    SELECT DISTINCT ON (cust_id, site) cust_id, site, created_date, month AS cohort_month,
           CASE WHEN credit_id IN (SELECT credit_id FROM touched_credits)
                THEN 'card' ELSE 'other' END AS channel
    FROM lent
    JOIN campaign_products USING (product)
    ORDER BY created_date, credit_id
)
SELECT e.site, cohort_month, channel, m.month,
       count(DISTINCT e.cust_id) AS borrowers,
       count(DISTINCT r.cust_id) FILTER (r.month = m.month) AS repeaters,
       count(DISTINCT r.cust_id) FILTER (r.month <= m.month) AS ever_repeated,
       coalesce(sum(r.amount_usd) FILTER (r.month = m.month), 0)::DECIMAL(28, 2) AS repeat_usd
FROM entries e
JOIN (SELECT DISTINCT month FROM campaign_days) m ON m.month >= cohort_month
LEFT JOIN lent r ON r.cust_id = e.cust_id AND r.site = e.site AND r.created_date > e.created_date
GROUP BY ALL

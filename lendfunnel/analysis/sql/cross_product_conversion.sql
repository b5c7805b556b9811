-- uses: audience, campaign_days
WITH followed AS (
    SELECT DISTINCT credit_id, cust_id, site, a.product AS touched_product,
           c.product AS credit_product, amount_usd
    FROM credits c
    JOIN campaign_days ON day = created_date
    JOIN audience a USING (cust_id, site)
    WHERE c.product IS NOT NULL AND created_date - touch_date BETWEEN 0 AND 5
)
SELECT site, touched_product, credit_product, count(*) AS credit_count,
       count(DISTINCT cust_id) AS borrowers,
       coalesce(sum(amount_usd), 0)::DECIMAL(28, 2) AS credit_usd
FROM followed
GROUP BY ALL

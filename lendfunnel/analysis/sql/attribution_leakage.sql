-- uses: promoted_credits, click_days, touched_credits, offer_base, eligible_offers
WITH verdicts AS (
    SELECT *, CASE
        WHEN NOT EXISTS (FROM click_days k
                         WHERE k.cust_id = c.cust_id AND k.site = c.site AND k.product = c.product
                           AND c.created_date - click_date BETWEEN 0 AND 5) THEN 'no_click'
        WHEN credit_id NOT IN (SELECT credit_id FROM touched_credits) THEN 'no_view'
        WHEN NOT EXISTS (FROM offers o WHERE o.offer_id = c.offer_id AND o.site = c.site)
            THEN 'unknown_offer'
        WHEN offer_id NOT IN (SELECT offer_id FROM offer_base) THEN 'offer_not_kept'
        WHEN offer_id NOT IN (SELECT offer_id FROM eligible_offers) THEN 'seller_ineligible'
        ELSE 'counted'
    END AS outcome
    FROM promoted_credits c
)
SELECT site, month, product, outcome, count(*) AS credit_count,
       coalesce(sum(amount_usd), 0)::DECIMAL(28, 2) AS credit_usd
FROM verdicts
GROUP BY ALL

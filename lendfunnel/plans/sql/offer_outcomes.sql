-- uses: paired_offers, attributed_credits, depth_ever, view_days, click_days
SELECT o.offer_id, o.cust_id, o.site, o.month, o.product, o.segment, e.entity_type,
       EXISTS (FROM view_days v WHERE v.cust_id = o.cust_id AND v.site = o.site) AS viewed,
       EXISTS (FROM click_days k
               WHERE k.cust_id = o.cust_id AND k.site = o.site AND k.product = o.product)
           AS clicked,
       d.step, d.path, o.amount_lc AS offer_lc, o.amount_usd AS offer_usd,
       c.cust_id AS credit_cust_id, c.first_credit,
       c.amount_lc AS credit_lc, c.amount_usd AS credit_usd
FROM paired_offers o
LEFT JOIN entities e USING (cust_id)
LEFT JOIN depth_ever d USING (cust_id, site, product)
LEFT JOIN attributed_credits c USING (offer_id, site)

-- uses: touched_credits
SELECT DISTINCT site, offer_id, cust_id, product, amount_lc, amount_usd, first_credit
FROM touched_credits

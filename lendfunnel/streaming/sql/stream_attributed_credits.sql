-- uses: touched_credits
SELECT credit_id, offer_id, cust_id, site, product, created_date, amount_usd FROM touched_credits

-- uses: promoted_credits, audience
SELECT DISTINCT promoted_credits.*
FROM promoted_credits
JOIN audience USING (cust_id, site, product)
WHERE created_date - touch_date BETWEEN 0 AND 5

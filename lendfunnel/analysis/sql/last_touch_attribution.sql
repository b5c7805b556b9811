-- uses: promoted_credits, audience
SELECT credit_id, c.cust_id, c.site, c.product, created_date,
       max(touch_date) AS last_touch_date,
       (created_date - max(touch_date))::INT AS lag_days,
       count(*) FILTER (created_date - touch_date <= 5)::INT AS window_touches,
       window_touches > 0 AS attributed
FROM promoted_credits c
LEFT JOIN audience a
       ON a.cust_id = c.cust_id AND a.site = c.site AND a.product = c.product
      AND touch_date <= created_date
GROUP BY credit_id, c.cust_id, c.site, c.product, created_date

-- uses: eligible_pairs
SELECT offer_id, cust_id, site, created_date AS start_date,
       if(status = 'CLOSED', finished_date, expiry_date) AS end_date, amount_usd
FROM offers o
WHERE product = 'consumer' AND site IN ('SA', 'SB', 'SC')
  AND EXISTS (FROM eligible_pairs p
              WHERE p.cust_id = o.cust_id AND p.month_id = strftime(o.created_date, '%Y%m')::INT)

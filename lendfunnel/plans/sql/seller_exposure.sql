-- uses: view_days, click_days
SELECT cust_id, site, bool_or(seen = 'card') AS viewed,
       bool_or(seen = 'fixed_term') AS clicked_fixed_term,
       bool_or(seen = 'sales_pct') AS clicked_sales_pct,
       bool_or(seen = 'express') AS clicked_express,
       bool_or(seen = 'seller_line') AS clicked_seller_line
FROM (SELECT cust_id, site, 'card' AS seen FROM view_days
      UNION ALL
      SELECT cust_id, site, product FROM click_days)
GROUP BY ALL

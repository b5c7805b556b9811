-- uses: view_days, click_days
SELECT cust_id, site, product, click_date AS touch_date
FROM click_days
JOIN view_days USING (cust_id, site)
WHERE view_date = click_date

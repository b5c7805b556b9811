-- uses: view_events, click_events
SELECT cust_id, site, product, click_date AS touch_date,
       date_trunc('month', greatest(min(v.loaded_ts), min(c.loaded_ts)))::DATE AS added_in
FROM click_events c
JOIN view_events v USING (cust_id, site)
WHERE view_date = click_date
GROUP BY ALL

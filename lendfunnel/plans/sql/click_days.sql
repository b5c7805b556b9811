-- uses: click_events
SELECT cust_id, site, product, click_date, count(*) AS click_rows
FROM click_events
GROUP BY ALL

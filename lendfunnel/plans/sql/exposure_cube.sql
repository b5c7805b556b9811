-- uses: view_events, click_events, eligible_sellers
WITH clickers AS (
    SELECT DISTINCT cust_id, site, month, product
    FROM click_events
    JOIN eligible_sellers USING (cust_id, site)
    WHERE month_id = strftime(month, '%Y%m')::INT
), viewers AS (
    SELECT * FROM clickers SEMI JOIN view_events USING (cust_id, site, month)
)
SELECT site, month, product,
       (SELECT count(DISTINCT cust_id) FROM viewers v
        WHERE v.site = c.site AND v.month = c.month) AS views_all,
       (SELECT count(*) FROM viewers v
        WHERE v.site = c.site AND v.month = c.month AND v.product = c.product) AS views,
       count(*) AS clicks
FROM clickers c
GROUP BY site, month, product

-- uses: eligible_sellers, view_events, click_events
WITH months AS (
    SELECT cust_id, site, make_date(month_id // 100, month_id % 100, 1) AS month
    FROM eligible_sellers
    WHERE month_id BETWEEN 202601 AND 202606
), behaviour AS (
    SELECT site, month,
           (SELECT count(DISTINCT view_date) FROM view_events v
            WHERE v.cust_id = s.cust_id AND v.site = s.site AND v.month = s.month) AS days,
           EXISTS (FROM click_events c
                   WHERE c.cust_id = s.cust_id AND c.site = s.site AND c.month = s.month) AS clicked
    FROM months s
)
SELECT site, month, days::INT AS days_viewed, count(*) AS sellers,
       count(*) FILTER (clicked) AS clickers, 100 * clickers / sellers AS click_rate
FROM behaviour
GROUP BY site, month, days

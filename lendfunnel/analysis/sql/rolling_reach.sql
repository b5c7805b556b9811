-- uses: campaign_sites, campaign_days, view_days, click_days
SELECT site, day AS end_date, window_days,
       (SELECT count(DISTINCT cust_id) FROM view_days v
        WHERE v.site = s.site AND day - view_date BETWEEN 0 AND window_days - 1) AS viewers,
       (SELECT count(DISTINCT cust_id) FROM click_days c
        WHERE c.site = s.site AND day - click_date BETWEEN 0 AND window_days - 1) AS clickers
FROM campaign_sites s, campaign_days, unnest([7, 30]) AS t(window_days)

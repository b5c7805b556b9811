-- uses: consumer_intervals, campaign_days
SELECT DISTINCT ON (cust_id, site, month) cust_id, site, month, offer_id, amount_usd
FROM consumer_intervals
JOIN campaign_days ON day BETWEEN start_date AND end_date
ORDER BY start_date DESC, offer_id DESC

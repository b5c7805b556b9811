-- uses: express_intervals, campaign_days, eligible_across_sites
SELECT DISTINCT ON (cust_id, month) cust_id, month, site, offer_id, start_date, end_date, amount_usd
FROM express_intervals
JOIN campaign_days ON day BETWEEN start_date AND end_date
JOIN eligible_across_sites USING (cust_id)
WHERE month_id = strftime(month, '%Y%m')::INT
ORDER BY start_date DESC, end_date DESC, offer_id DESC NULLS LAST, amount_lc DESC NULLS LAST, site

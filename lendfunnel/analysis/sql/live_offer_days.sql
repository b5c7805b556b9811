-- Each day of the period on which a known customer has a live offer of a family.
-- uses: express_intervals, consumer_intervals, campaign_days
SELECT DISTINCT cust_id, site, family, day
FROM (SELECT 'express' AS family, cust_id, site, start_date, end_date FROM express_intervals
      UNION ALL
      SELECT 'consumer', cust_id, site, start_date, end_date FROM consumer_intervals)
JOIN campaign_days ON day BETWEEN start_date AND end_date
WHERE cust_id IS NOT NULL

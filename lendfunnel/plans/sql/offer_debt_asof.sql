-- uses: campaign_sites, campaign_days
SELECT DISTINCT ON (offer_id) offer_id, cust_id, site, product, created_date,
       (month - 1 - INTERVAL 1 MONTH)::DATE AS lookback_start, snapshot_ts, balance_lc
FROM offers
JOIN campaign_sites USING (site)
JOIN campaign_days ON day = created_date
JOIN debt_history USING (cust_id)
WHERE is_duplicate = 0
  AND product NOT IN ('express', 'vehicle', 'consumer')
  AND snapshot_ts::DATE BETWEEN lookback_start AND created_date
ORDER BY snapshot_ts DESC, balance_lc DESC NULLS LAST

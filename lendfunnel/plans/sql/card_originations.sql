-- uses: campaign_days, eligible_pairs
WITH accounts AS (
    SELECT cust_id, account.site AS site, strftime(account.created_date, '%Y%m')::INT AS month_id
    FROM (SELECT cust_id, unnest(card_accounts) AS account FROM entities)
)
SELECT p.site, month, count(DISTINCT cust_id) AS purchasers,
       round(fsum(amount_lc / nullif(rate, 0))::DECIMAL(38, 6))::BIGINT AS purchase_usd
FROM card_purchases p
JOIN campaign_days ON day = purchase_ts::DATE
JOIN accounts USING (cust_id, site)
JOIN eligible_pairs USING (cust_id, site, month_id)
LEFT JOIN fx_rates f ON rate_date = day AND upper(f.site) = upper(p.site)
WHERE upper(status) IN ('PROCESSED', 'PENDING', 'NORMAL')
GROUP BY ALL

-- uses: campaign_sites, campaign_days, eligible_pairs
SELECT c.site, month, count(DISTINCT cust_id) AS borrowers,
       round(fsum(if(old_credit_id IS NULL, amount_usd, additional_lc / nullif(rate, 0)))
             ::DECIMAL(38, 6))::BIGINT AS loan_usd
FROM credits c
JOIN campaign_sites USING (site)
JOIN campaign_days ON day = created_date
JOIN eligible_pairs USING (cust_id, site)
LEFT JOIN fx_rates f
       ON rate_date = created_date AND upper(trim(f.site, ' ')) = upper(trim(renewal_site, ' '))
WHERE month_id = strftime(month, '%Y%m')::INT
  AND status NOT IN ('CANCELLED', 'ANNULLED', 'PENDING')
  AND product <> 'vehicle'
  AND NOT contains(product_code, 'REFI')
GROUP BY ALL

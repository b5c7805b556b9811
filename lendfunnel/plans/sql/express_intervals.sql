-- uses: campaign_sites, month_end_fx
SELECT v.offer_id, v.cust_id, v.site, v.valid_from AS start_date,
       if(v.status IN ('CANCELLED', 'EXPIRED', 'CANCELLED-MODIF'), o.expiry_date, v.valid_to)
           AS end_date,
       v.amount_lc, v.amount_lc / nullif(f.rate, 0) AS amount_usd
FROM offer_versions v
JOIN campaign_sites USING (site)
LEFT JOIN offers o USING (offer_id)
LEFT JOIN month_end_fx f ON f.site = v.site AND f.month = date_trunc('month', v.valid_from)
WHERE v.product_type = 4

-- uses: cohort_slices, cohort_dashboard
SELECT month, unnest(['USD', 'LC']) AS currency,
       replace(site, 'ALL', 'TOTAL') AS site, replace(product, 'ALL', 'TOTAL') AS product,
       offered, views, clicks, simulator, review, originated, cvr,
       unnest([offer_usd, offer_lc]) AS offer_amount,
       unnest([credit_usd, credit_lc]) AS credit_amount,
       unnest([ticket_usd, ticket_lc]) AS ticket
FROM cohort_slices s
NATURAL JOIN cohort_dashboard
WHERE segment = 'ALL' AND entity_type = 'ALL'
  AND ((s.site = 'ALL' AND s.product = 'ALL')
       OR (s.site <> 'ALL' AND s.product <> 'ALL' AND offered + originated > 0))

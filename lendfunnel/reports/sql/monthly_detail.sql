-- uses: monthly_slices, monthly_dashboard
SELECT month, replace(site, 'ALL', 'TOTAL') AS site, replace(product, 'ALL', 'TOTAL') AS product,
       offered, views, clicks, simulator, review, originated, cvr, offer_usd, credit_usd, ticket_usd
FROM monthly_slices s
NATURAL JOIN monthly_dashboard
WHERE (s.site = 'ALL' AND s.product = 'ALL')
   OR (s.site <> 'ALL' AND s.product <> 'ALL' AND offered + originated > 0)

-- uses: eligible_offers, application_visits, click_events
SELECT DISTINCT ON (offer_id)
       offer_id, cust_id, site, product, e.month, step, path, expiry_date, amount_usd
FROM eligible_offers e
JOIN (SELECT offer_id, status, expiry_date, finished_date FROM offers) USING (offer_id)
JOIN application_visits USING (cust_id, site, product)
JOIN click_events USING (cust_id, site, product)
ANTI JOIN (FROM credits WHERE created_date <= DATE '2026-06-15') USING (offer_id, site)
WHERE step >= 2 AND visit_date >= created_date AND click_date >= created_date
  AND status = 'APPROVED' AND expiry_date >= DATE '2026-06-15'
  AND (finished_date IS NULL OR finished_date > DATE '2026-06-15')
ORDER BY step DESC, path

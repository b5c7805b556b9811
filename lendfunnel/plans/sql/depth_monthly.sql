-- uses: application_visits, click_events
SELECT DISTINCT ON (cust_id, site, product, month) cust_id, site, product, month, step, path
FROM application_visits
SEMI JOIN click_events USING (cust_id, site, product, month)
ORDER BY step DESC NULLS LAST, path

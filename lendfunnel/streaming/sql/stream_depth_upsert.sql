-- uses: page_visits
SELECT cust_id, site, product, max(step) AS step,
       first(path ORDER BY step DESC NULLS LAST, path) AS path,
       min(visit_date) AS first_date, max(visit_date) AS last_date
FROM page_visits
GROUP BY ALL

-- uses: view_events
SELECT cust_id, site, view_date, count(*) AS view_rows
FROM view_events
GROUP BY ALL

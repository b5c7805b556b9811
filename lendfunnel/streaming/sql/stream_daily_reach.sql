-- uses: view_events
SELECT site, view_date, count(*) AS view_rows, count(DISTINCT cust_id) AS viewers
FROM view_events
GROUP BY ALL

-- uses: view_events, click_events
WITH delays AS (
    SELECT site, product,
           greatest(min(v.loaded_ts)::DATE, min(c.loaded_ts)::DATE, click_date) - click_date AS days
    FROM click_events c
    JOIN view_events v USING (cust_id, site)
    WHERE view_date = click_date
    GROUP BY cust_id, site, product, click_date
)
SELECT DISTINCT site, product, days::INT AS days_late,
       count(*) OVER (PARTITION BY site, product, days) AS touches,
       100 * cume_dist() OVER (PARTITION BY site, product ORDER BY days) AS complete_pct
FROM delays

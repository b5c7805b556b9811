-- Visits by known customers, from both logs.
-- uses: page_visits, decoded_tracks, campaign_sites, campaign_days
SELECT TRY_CAST(cust_id AS BIGINT) AS cust_id, site, product, visit_date, month, step, path
FROM page_visits
WHERE TRY_CAST(page_visits.cust_id AS BIGINT)::VARCHAR = page_visits.cust_id
UNION ALL
SELECT cust_id, site, 'seller_line', event_date, month, step, NULL
FROM decoded_tracks
JOIN (VALUES ('/seller_line/amount_input', 2), ('/seller_line/term_selection', 3),
             ('/seller_line/accept', 4), ('/seller_line/congrats', 5)) AS t(path, step) USING (path)
JOIN campaign_sites USING (site)
JOIN campaign_days ON day = event_date
WHERE line_product = 'long_term' AND cust_id IS NOT NULL

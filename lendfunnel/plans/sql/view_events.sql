-- uses: decoded_tracks, campaign_sites, campaign_days
SELECT cust_id, site, event_date AS view_date, month, loaded_ts
FROM decoded_tracks
JOIN campaign_sites USING (site)
JOIN campaign_days ON day = event_date
WHERE path = '/summary/component' AND component_id = 'credit_card' AND cust_id IS NOT NULL

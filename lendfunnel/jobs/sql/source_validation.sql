WITH grains(table_name, grain) AS (
    SELECT 'offers', [offer_id::TEXT] FROM offers
    UNION ALL SELECT 'credits', [credit_id::TEXT] FROM credits
    UNION ALL SELECT 'entities', [cust_id::TEXT] FROM entities
    UNION ALL SELECT 'seller_segments', [cust_id::TEXT, site, month_id::TEXT] FROM seller_segments
    UNION ALL SELECT 'seller_units', [cust_id::TEXT, site, month_id::TEXT] FROM seller_units
    UNION ALL SELECT 'fx_rates', [site, rate_date::TEXT] FROM fx_rates
    UNION ALL SELECT 'debt_history', [cust_id::TEXT, snapshot_ts::TEXT] FROM debt_history
    UNION ALL SELECT 'offer_versions', [offer_id::TEXT, valid_from::TEXT] FROM offer_versions
    UNION ALL SELECT 'card_purchases', [cust_id::TEXT, site, purchase_ts::TEXT] FROM card_purchases
    UNION ALL SELECT 'card_clicks', [cust_id::TEXT, site, click_date::TEXT, card_key]
              FROM card_clicks
    UNION ALL SELECT 'nav_steps', [cust_id, site, nav_date::TEXT, path] FROM nav_steps
    UNION ALL SELECT 'tracks', [usr.user_id::TEXT, site, event_date::TEXT, path] FROM tracks
), counted AS (
    SELECT table_name, grain, list_count(grain) = len(grain) AS keyed, count(*) AS key_rows
    FROM grains
    GROUP BY ALL
)
SELECT table_name,
       coalesce(sum(key_rows), 0)::BIGINT AS total_rows,
       coalesce(sum(key_rows) FILTER (NOT keyed), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (keyed) AS distinct_keys,
       count(*) FILTER (keyed AND key_rows > 1) AS repeated_keys,
       coalesce(max(key_rows) FILTER (keyed), 0) AS max_key_rows
FROM unnest(['offers', 'credits', 'entities', 'seller_segments', 'seller_units', 'fx_rates',
             'debt_history', 'offer_versions', 'card_purchases', 'card_clicks', 'nav_steps',
             'tracks']) AS t(table_name)
LEFT JOIN counted USING (table_name)
GROUP BY ALL

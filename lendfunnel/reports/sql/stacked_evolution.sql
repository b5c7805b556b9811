-- uses: placement_slices, campaign_products
WITH categories(dimension, category, product, segment) AS (
    SELECT 'product', product, product, 'ALL' FROM campaign_products
    UNION ALL
    SELECT 'segment', segment, 'ALL', segment
    FROM unnest(['1.LONGTAIL', '2.SMB', '3.BIG SELLERS']) AS t(segment)
), grid AS (
    FROM (SELECT DISTINCT site, entity_type, user_class, month
          FROM placement_slices WHERE month <> 'ALL' AND cube_rows > 0), categories
)
SELECT site, entity_type, user_class, (month || '-01')::DATE AS month, dimension, category,
       coalesce(offered, 0) AS offered, coalesce(offer_usd, 0) AS offer_usd,
       coalesce(offer_lc, 0) AS offer_lc, coalesce(originated, 0) AS originated,
       coalesce(credit_usd, 0) AS credit_usd, coalesce(credit_lc, 0) AS credit_lc
FROM grid
LEFT JOIN placement_slices USING (site, entity_type, user_class, month, product, segment)

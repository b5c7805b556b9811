-- The rows of all four cubes, reduced to their sellers, funnel stages, originations and USD.
-- uses: monthly_cube, exposure_cube, cohort_cube, universe_cube
SELECT 'monthly_cube' AS dataset, site, month, offered AS sellers, NULL::BIGINT AS views,
       IF(step >= 2, offered, 0) AS simulator, originated, coalesce(credit_usd, 0) AS credit_usd
FROM monthly_cube
UNION ALL
SELECT 'exposure_cube', site, month, clicks, views, NULL, NULL, NULL FROM exposure_cube
UNION ALL
SELECT 'cohort_cube', site, month, offered, views, IF(step >= 2, offered, 0), originated,
       coalesce(credit_usd, 0)
FROM cohort_cube
UNION ALL
SELECT 'universe_cube', site, month, all_offered, NULL, NULL, all_originated, all_credit_usd
FROM universe_cube

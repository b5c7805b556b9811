-- The cohort cube's main measures per site, month and product, one to a row.
-- uses: cohort_cube
SELECT site, month, product,
       unnest(['offered', 'views', 'clicks', 'originated', 'credit_usd']) AS measure,
       unnest([sum(offered), sum(views), sum(clicks), sum(originated), sum(credit_usd)])::BIGINT
           AS value
FROM cohort_cube
GROUP BY site, month, product

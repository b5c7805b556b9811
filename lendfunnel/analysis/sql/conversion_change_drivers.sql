-- uses: cohort_cube
WITH cells AS (
    SELECT month, site, product, segment,
           sum(offered)::BIGINT AS offered, sum(originated)::BIGINT AS originated,
           100 * sum(originated) / sum(offered) AS rate
    FROM cohort_cube
    GROUP BY month, site, product, segment
), months AS (
    SELECT month, sum(offered) AS total, 100 * sum(originated) / sum(offered) AS overall
    FROM cells
    GROUP BY month
), compared AS (
    SELECT DISTINCT later.month, earlier.month AS prev_month, site, product, segment,
           later.total, earlier.total AS prev_total,
           (later.overall + earlier.overall) / 2 AS mean_overall
    FROM months later
    JOIN months earlier ON earlier.month + INTERVAL 1 MONTH = later.month
    JOIN cells ON cells.month IN (later.month, earlier.month)
), sides AS (
    SELECT c.month, c.site, c.product, c.segment, mean_overall,
           coalesce(e.offered, 0) AS prev_offered, coalesce(e.originated, 0) AS prev_originated,
           coalesce(l.offered, 0) AS offered, coalesce(l.originated, 0) AS originated,
           coalesce(e.offered, 0) / prev_total AS prev_share,
           coalesce(l.offered, 0) / total AS share,
           coalesce(e.rate, l.rate) AS prev_rate, coalesce(l.rate, e.rate) AS rate
    FROM compared c
    LEFT JOIN cells l ON l.month = c.month AND l.site = c.site AND l.product = c.product
                     AND l.segment IS NOT DISTINCT FROM c.segment
    LEFT JOIN cells e ON e.month = c.prev_month AND e.site = c.site AND e.product = c.product
                     AND e.segment IS NOT DISTINCT FROM c.segment
)
SELECT month, site, product, segment, prev_offered, prev_originated, offered, originated,
       (rate - prev_rate) * (share + prev_share) / 2 AS rate_effect,
       (share - prev_share) * ((rate + prev_rate) / 2 - mean_overall) AS mix_effect
FROM sides

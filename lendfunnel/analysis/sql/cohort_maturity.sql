-- uses: eligible_offers, touched_credits
WITH dated AS (
    SELECT *, (SELECT min(c.created_date) FROM touched_credits c
               WHERE c.offer_id = o.offer_id AND c.site = o.site
                 AND c.created_date >= o.created_date) AS converted_on
    FROM eligible_offers o
)
SELECT site, month, product, age::INT AS age_days, count(*) AS observed,
       count(*) FILTER (converted_on - created_date <= age) AS converted,
       100 * converted / observed AS cvr
FROM dated, range(31) AS t(age)
WHERE created_date + age::INT <= DATE '2026-06-15'
GROUP BY site, month, product, age

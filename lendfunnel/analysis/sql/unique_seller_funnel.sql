-- uses: offer_outcomes
SELECT coalesce(site, 'ALL') AS site, coalesce(strftime(month, '%Y-%m'), 'ALL') AS month,
       coalesce(product, 'ALL') AS product,
       count(DISTINCT cust_id) AS offered,
       count(DISTINCT cust_id) FILTER (viewed) AS views,
       count(DISTINCT cust_id) FILTER (clicked) AS clicks,
       count(DISTINCT cust_id) FILTER (step >= 2) AS simulator,
       count(DISTINCT cust_id) FILTER (step >= 4) AS review,
       count(DISTINCT cust_id) FILTER (credit_cust_id IS NOT NULL) AS originated
FROM offer_outcomes o
GROUP BY CUBE (o.site, o.month, o.product)
HAVING count(*) > 0

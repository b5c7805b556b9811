-- uses: eligible_offers, view_days, click_days, application_visits
WITH seen AS (
    SELECT *, (SELECT min(view_date) FROM view_days v
               WHERE v.cust_id = o.cust_id AND v.site = o.site AND view_date >= created_date) AS d1
    FROM eligible_offers o
), clicked AS (
    SELECT *, (SELECT min(click_date) FROM click_days c
               WHERE c.cust_id = o.cust_id AND c.site = o.site AND c.product = o.product
                 AND click_date >= d1) AS d2
    FROM seen o
), simulated AS (
    SELECT *, (SELECT min(visit_date) FROM application_visits v
               WHERE v.cust_id = o.cust_id AND v.site = o.site AND v.product = o.product
                 AND step >= 2 AND visit_date >= d2) AS d3
    FROM clicked o
), reviewed AS (
    SELECT *, (SELECT min(visit_date) FROM application_visits v
               WHERE v.cust_id = o.cust_id AND v.site = o.site AND v.product = o.product
                 AND step >= 4 AND visit_date >= d3) AS d4
    FROM simulated o
), granted AS (
    SELECT *, (SELECT min(c.created_date) FROM credits c
               WHERE c.offer_id = o.offer_id AND c.site = o.site
                 AND c.created_date BETWEEN d4 AND DATE '2026-06-15') AS d5
    FROM reviewed o
)
SELECT site, month, product, count(*) AS offered, count(d1) AS viewed, count(d2) AS clicked,
       count(d3) AS simulator, count(d4) AS review, count(d5) AS originated
FROM granted
GROUP BY ALL

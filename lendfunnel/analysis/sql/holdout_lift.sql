-- uses: campaign_sites, campaign_days, campaign_products
WITH taken AS (
    SELECT site, product, withheld,
           coalesce(credit_date BETWEEN created_date AND DATE '2026-06-15', false) AS converted
    FROM card_holdout
    JOIN campaign_sites USING (site)
    JOIN campaign_days ON day = created_date
), arms AS (
    SELECT s.site, p.product,
           count(*) FILTER (NOT withheld) AS shown,
           count(*) FILTER (withheld) AS control,
           count(*) FILTER (NOT withheld AND converted) AS shown_converted,
           count(*) FILTER (withheld AND converted) AS control_converted
    FROM taken t,
         unnest([t.site, 'ALL']) AS s(site),
         (SELECT product FROM campaign_products UNION SELECT 'ALL') p
    WHERE p.product IN (t.product, 'ALL')
    GROUP BY ALL
), rates AS (
    SELECT *, shown_converted / nullif(shown, 0) AS p, control_converted / nullif(control, 0) AS q
    FROM arms
)
SELECT * EXCLUDE (p, q),
       shown * (p - q) AS extra_conversions,
       shown * sqrt(p * (1 - p) / shown + q * (1 - q) / control) AS std_error,
       p / nullif(q, 0) AS lift
FROM rates

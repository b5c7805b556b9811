-- uses: campaign_sites, campaign_days
WITH gaps AS (
    SELECT s.site, day,
           CASE WHEN count(rate_date) = 0 THEN 'missing' WHEN count(rate) = 0 THEN 'null'
                ELSE 'zero' END AS problem
    FROM campaign_sites s
    CROSS JOIN campaign_days
    LEFT JOIN fx_rates f ON upper(f.site) = s.site AND rate_date = day
    GROUP BY s.site, day
    HAVING count(nullif(rate, 0)) = 0
)
SELECT g.site, day AS rate_date, problem, count(purchase_ts) AS purchases,
       coalesce(sum(amount_lc), 0)::DECIMAL(28, 2) AS amount_lc
FROM gaps g
LEFT JOIN card_purchases p
       ON p.site = g.site AND purchase_ts::DATE = day
      AND upper(status) IN ('PROCESSED', 'PENDING', 'NORMAL')
GROUP BY ALL

-- uses: promoted_credits, audience
WITH verdicts AS (
    SELECT *, EXISTS (FROM audience a
                      WHERE a.cust_id = c.cust_id AND a.site = c.site AND a.product = c.product
                        AND created_date - touch_date BETWEEN 0 AND days) AS touched
    FROM promoted_credits c, range(31) AS t(days)
)
SELECT site, product, days::INT AS window_days, count(*) AS all_credits,
       count(*) FILTER (touched) AS attributed,
       count(DISTINCT cust_id) FILTER (touched) AS borrowers,
       coalesce(sum(amount_usd) FILTER (touched), 0)::DECIMAL(28, 2) AS credit_usd
FROM verdicts
GROUP BY ALL

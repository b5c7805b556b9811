-- uses: promoted_credits
WITH classified AS (
    SELECT c.site, c.month, c.amount_usd,
           CASE first_credit WHEN 1 THEN 'NEW' WHEN 0 THEN 'OLD' ELSE 'UNKNOWN' END AS credit_class,
           CASE WHEN o.offer_id IS NULL THEN 'UNKNOWN'
                WHEN user_status IN ('1', 'NEW') THEN 'NEW'
                WHEN user_status IN ('0', 'OLD') OR user_status IS NULL THEN 'OLD'
                ELSE 'UNKNOWN' END AS offer_class,
           CASE WHEN c.cust_id IS NULL THEN 'UNKNOWN'
                WHEN EXISTS (
                    FROM credits e
                    WHERE e.cust_id = c.cust_id
                      AND (e.created_date < c.created_date
                           OR (e.created_date = c.created_date AND e.credit_id < c.credit_id))
                ) THEN 'OLD'
                ELSE 'NEW' END AS history_class
    FROM promoted_credits c
    LEFT JOIN offers o ON o.offer_id = c.offer_id AND o.site = c.site
)
SELECT * EXCLUDE (amount_usd), count(*) AS credit_count,
       coalesce(sum(amount_usd), 0)::DECIMAL(28, 2) AS credit_usd
FROM classified
GROUP BY ALL

-- uses: offer_debt_asof, eligible_across_sites
WITH candidates AS (
    SELECT o.*, a.balance_lc, upper(o.category) LIKE '%RENEW%' AS renewal,
           (SELECT max(rate) FROM fx_rates f
            WHERE upper(trim(f.site, ' ')) = o.site AND f.rate_date = o.created_date) AS rate
    FROM offers o
    JOIN offer_debt_asof a USING (offer_id)
    JOIN eligible_across_sites e
      ON e.cust_id = o.cust_id AND e.month_id = strftime(o.created_date, '%Y%m')::INT
), valued AS (
    SELECT cust_id, if(renewal, 'fixed_term', product) AS product,
           date_trunc('month', created_date)::DATE AS month, site, offer_id, created_date,
           if(renewal, (amount_lc - coalesce(balance_lc, 0)) / nullif(rate, 0), amount_usd::DOUBLE)
               AS amount_usd
    FROM candidates
)
SELECT DISTINCT ON (cust_id, product, month) cust_id, product, month, site, offer_id, amount_usd
FROM valued
ORDER BY created_date DESC, offer_id DESC

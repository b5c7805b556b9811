-- uses: paired_offers, attributed_credits, depth_monthly, stage_labels
WITH granted AS (
    SELECT DISTINCT site, offer_id, cust_id AS borrower, product AS lent_product,
           amount_lc AS lent_lc, amount_usd AS lent_usd
    FROM attributed_credits
)
SELECT site, month, product, segment, 'online' AS unit,
       coalesce(stage, '0.SIN INGRESO') AS stage, step, path, user_status,
       count(DISTINCT cust_id) AS offered,
       round(sum(amount_lc))::BIGINT AS offer_lc,
       round(sum(amount_usd))::BIGINT AS offer_usd,
       count(DISTINCT borrower) AS originated,
       round(sum(lent_lc))::BIGINT AS credit_lc,
       round(sum(lent_usd))::BIGINT AS credit_usd
FROM paired_offers
LEFT JOIN granted USING (offer_id, site)
LEFT JOIN depth_monthly USING (cust_id, site, product, month)
LEFT JOIN stage_labels USING (step)
GROUP BY ALL

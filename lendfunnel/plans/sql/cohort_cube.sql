-- uses: offer_outcomes, stage_labels
SELECT site, month, product, segment, 'online' AS unit,
       coalesce(stage, '0.SIN INGRESO') AS stage, step, path, first_credit, entity_type,
       count(DISTINCT cust_id) FILTER (viewed) AS views,
       count(DISTINCT cust_id) FILTER (clicked) AS clicks,
       count(DISTINCT cust_id) AS offered,
       round(sum(offer_lc))::BIGINT AS offer_lc,
       round(sum(offer_usd))::BIGINT AS offer_usd,
       count(DISTINCT credit_cust_id) AS originated,
       round(sum(credit_lc))::BIGINT AS credit_lc,
       round(sum(credit_usd))::BIGINT AS credit_usd
FROM offer_outcomes
LEFT JOIN stage_labels USING (step)
GROUP BY ALL

-- uses: placement_slices, penetration
SELECT site, month, product, segment, entity_type, user_class,
       offered, views, clicks, simulator, review, originated,
       offer_usd, offer_lc, credit_usd, credit_lc,
       coalesce((20000 * originated + offered) // nullif(2 * offered, 0) / 100, 0) AS cvr,
       coalesce((2 * credit_usd + sign(credit_usd) * originated) // nullif(2 * originated, 0), 0)
           AS ticket_usd,
       coalesce((2 * credit_lc + sign(credit_lc) * originated) // nullif(2 * originated, 0), 0)
           AS ticket_lc,
       (2000 * offered + all_offered) // nullif(2 * all_offered, 0) / 10 AS offered_pct,
       (2000 * originated + all_originated) // nullif(2 * all_originated, 0) / 10
           AS originated_pct,
       CASE WHEN all_credit_usd > 0 THEN
           (2000 * credit_usd + sign(credit_usd) * all_credit_usd) // (2 * all_credit_usd) / 10
       END AS usd_pct,
       (2000 * new_originated + originated) // nullif(2 * originated, 0) / 10 AS new_pct,
       CASE WHEN credit_usd > 0 THEN
           (2000 * new_usd + sign(new_usd) * credit_usd) // (2 * credit_usd) / 10
       END AS new_usd_pct
FROM placement_slices
JOIN (SELECT DISTINCT site, month, all_offered, all_originated, all_credit_usd FROM penetration)
    USING (site, month)

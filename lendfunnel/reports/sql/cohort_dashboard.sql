-- uses: cohort_slices
SELECT site, month, product, segment, entity_type, offered, views, clicks, originated,
       offer_usd, offer_lc, credit_usd, credit_lc,
       coalesce((20000 * originated + offered) // nullif(2 * offered, 0) / 100, 0) AS cvr,
       coalesce((2 * credit_usd + sign(credit_usd) * originated) // nullif(2 * originated, 0), 0)
           AS ticket_usd,
       coalesce((2 * credit_lc + sign(credit_lc) * originated) // nullif(2 * originated, 0), 0)
           AS ticket_lc
FROM cohort_slices

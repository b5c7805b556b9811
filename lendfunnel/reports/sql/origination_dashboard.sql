-- uses: monthly_slices
SELECT site, month, product, offered, originated, credit_usd,
       coalesce((2000 * originated + offered) // nullif(2 * offered, 0) / 10, 0) AS cvr,
       coalesce((2 * credit_usd + sign(credit_usd) * originated) // nullif(2 * originated, 0), 0)
           AS ticket_usd,
       new_originated, old_originated,
       coalesce((2000 * new_originated + known) // nullif(2 * known, 0) / 10, 0) AS new_pct,
       coalesce((2000 * old_originated + known) // nullif(2 * known, 0) / 10, 0) AS old_pct
FROM (SELECT *, new_originated + old_originated AS known FROM monthly_slices)

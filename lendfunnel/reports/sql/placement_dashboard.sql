-- uses: placement_slices
SELECT site, product, segment, entity_type, user_class, month,
       offered, originated, credit_usd, credit_lc,
       coalesce((2000 * originated + offered) // nullif(2 * offered, 0) / 10, 0) AS cvr,
       coalesce((2 * credit_usd + sign(credit_usd) * originated) // nullif(2 * originated, 0), 0)
           AS ticket_usd,
       coalesce((2 * credit_lc + sign(credit_lc) * originated) // nullif(2 * originated, 0), 0)
           AS ticket_lc
FROM placement_slices
WHERE month <> 'ALL' AND cube_rows > 0

-- Here and in the other reports, n / d is rounded exactly as (2 * n + sign(n) * d) // (2 * d).
-- uses: monthly_slices
SELECT site, month, product, offered, views, clicks, originated, credit_usd,
       coalesce((20000 * originated + offered) // nullif(2 * offered, 0) / 100, 0) AS cvr,
       coalesce((2 * credit_usd + sign(credit_usd) * originated) // nullif(2 * originated, 0), 0)
           AS ticket_usd
FROM monthly_slices

-- uses: cohort_slices
SELECT site, month, product, offered, new_originated, old_originated, new_usd, old_usd,
       coalesce((20000 * n + offered) // nullif(2 * offered, 0) / 100, 0) AS new_cvr,
       coalesce((20000 * o + offered) // nullif(2 * offered, 0) / 100, 0) AS old_cvr,
       coalesce((20000 * (n + o) + offered) // nullif(2 * offered, 0) / 100, 0) AS total_cvr,
       coalesce((2 * new_usd + sign(new_usd) * n) // nullif(2 * n, 0), 0) AS new_ticket,
       coalesce((2 * old_usd + sign(old_usd) * o) // nullif(2 * o, 0), 0) AS old_ticket,
       (200 * n + o) // nullif(2 * o, 0) / 100 AS lift,
       (2000 * (n - o) + sign(n - o) * o) // nullif(2 * o, 0) / 10 AS lift_pct,
       (2000 * n + (n + o)) // nullif(2 * (n + o), 0) / 10 AS new_mix
FROM (SELECT *, new_originated AS n, old_originated AS o FROM cohort_slices)
WHERE segment = 'ALL' AND entity_type = 'ALL'

-- uses: cohort_steps
SELECT site, month, product, segment, entity_type, step_no, step_name, sellers,
       (2000 * sellers + base) // nullif(2 * base, 0) / 10 AS pct_of_offered,
       (2000 * sellers + previous) // nullif(2 * previous, 0) / 10 AS pct_of_previous
FROM (SELECT *, if(offered = 0, 1, offered) AS base FROM cohort_steps)

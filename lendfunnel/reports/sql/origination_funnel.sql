-- uses: monthly_steps, monthly_slices
WITH steps AS (
    SELECT site, month, product, step_no, step_name,
           if(step_no = 2, views_all, sellers) AS sellers, if(offered = 0, 1, offered) AS base
    FROM monthly_steps
    JOIN monthly_slices USING (site, month, product, offered)
    WHERE product <> 'ALL'
)
SELECT * EXCLUDE (base),
       if(step_no = 1, 100, (2000 * sellers + base) // nullif(2 * base, 0) / 10) AS pct_of_offered
FROM steps

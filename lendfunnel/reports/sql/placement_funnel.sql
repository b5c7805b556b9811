-- uses: placement_slices
WITH steps AS (
    SELECT site, month, product, segment, entity_type, user_class,
           unnest([1, 2, 3, 4, 5, 6, 7]) AS step_no,
           unnest(['Oferta', 'Views', 'Clicks', 'Loan Amount', 'Loan Term', 'R&C', 'Originación'])
               AS step_name,
           unnest([offered, views, clicks, loan_amount, loan_term, review, originated]) AS sellers,
           unnest([NULL, offered, views, clicks, loan_amount, loan_term, review]) AS previous,
           if(offered = 0, 1, offered) AS base
    FROM placement_slices
)
SELECT * EXCLUDE (previous, base),
       (2000 * sellers + base) // nullif(2 * base, 0) / 10 AS pct_of_offered,
       (2000 * sellers + previous) // nullif(2 * previous, 0) / 10 AS pct_of_previous
FROM steps

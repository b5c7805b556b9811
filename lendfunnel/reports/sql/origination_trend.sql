-- uses: cohort_slices
SELECT site, segment, entity_type, (month || '-01')::DATE AS month, measure,
       max(value) FILTER (product = 'fixed_term') AS fixed_term,
       max(value) FILTER (product = 'sales_pct') AS sales_pct,
       max(value) FILTER (product = 'express') AS express,
       max(value) FILTER (product = 'seller_line') AS seller_line
FROM (SELECT *, unnest(['originated', 'credit_usd', 'credit_lc']) AS measure,
             unnest([originated, credit_usd, credit_lc]) AS value
      FROM cohort_slices WHERE month <> 'ALL')
GROUP BY ALL
HAVING sum(cube_rows) > 0

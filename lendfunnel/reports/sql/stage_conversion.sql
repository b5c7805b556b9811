-- uses: cohort_funnel
SELECT site, month, product, segment, entity_type,
       max(sellers) FILTER (step_no = 1) AS offered,
       max(pct_of_offered) FILTER (step_no = 2) AS views_pct,
       max(pct_of_offered) FILTER (step_no = 3) AS clicks_pct,
       max(pct_of_offered) FILTER (step_no = 4) AS simulator_pct,
       max(pct_of_offered) FILTER (step_no = 5) AS review_pct,
       max(pct_of_offered) FILTER (step_no = 6) AS originated_pct
FROM cohort_funnel
WHERE product <> 'ALL'
GROUP BY ALL

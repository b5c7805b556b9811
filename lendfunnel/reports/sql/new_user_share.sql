-- uses: cohort_slices
SELECT site, month, product, segment, entity_type, originated, credit_usd, new_originated, new_usd,
       (2000 * new_originated + originated) // nullif(2 * originated, 0) / 10 AS new_pct,
       CASE WHEN credit_usd > 0 THEN
           (2000 * new_usd + sign(new_usd) * credit_usd) // (2 * credit_usd) / 10
       END AS new_usd_pct
FROM cohort_slices

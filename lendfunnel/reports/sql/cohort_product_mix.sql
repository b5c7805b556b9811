-- uses: cohort_slices
SELECT site, month, product, segment, entity_type, originated, credit_usd,
       coalesce((2000 * originated + n) // nullif(2 * n, 0) / 10, 0) AS originated_share,
       if(usd > 0, (2000 * credit_usd + sign(credit_usd) * usd) // (2 * usd) / 10, 0)
           AS usd_share
FROM cohort_slices
NATURAL JOIN (SELECT site, month, segment, entity_type, originated AS n, credit_usd AS usd
              FROM cohort_slices WHERE product = 'ALL')
WHERE product <> 'ALL'

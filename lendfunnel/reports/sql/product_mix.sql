-- uses: monthly_slices
SELECT site, month, product, originated, credit_usd,
       coalesce((2000 * originated + n) // nullif(2 * n, 0) / 10, 0) AS originated_share,
       if(usd > 0, (2000 * credit_usd + sign(credit_usd) * usd) // (2 * usd) / 10, 0)
           AS usd_share
FROM monthly_slices
NATURAL JOIN (SELECT site, month, originated AS n, credit_usd AS usd
              FROM monthly_slices WHERE product = 'ALL')
WHERE product <> 'ALL'

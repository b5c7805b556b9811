-- uses: monthly_slices
SELECT site, month, product, offered, originated,
       coalesce((2000 * offered + offers) // nullif(2 * offers, 0) / 10, 0) AS offered_share,
       coalesce((2000 * originated + loans) // nullif(2 * loans, 0) / 10, 0) AS originated_share
FROM monthly_slices
NATURAL JOIN (SELECT month, product, offered AS offers, originated AS loans
              FROM monthly_slices WHERE site = 'ALL')
WHERE site <> 'ALL'

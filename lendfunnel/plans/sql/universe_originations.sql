-- uses: loan_originations, card_originations
SELECT site, month,
       coalesce(borrowers, 0) + coalesce(purchasers, 0) AS all_originated,
       coalesce(loan_usd, 0) + coalesce(purchase_usd, 0) AS all_credit_usd
FROM loan_originations
FULL JOIN card_originations USING (site, month)

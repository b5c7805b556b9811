-- uses: monthly_steps
SELECT DISTINCT ON (site, month, product)
       site, month, product, step_no, step_name, previous AS previous_sellers, sellers,
       ((200 * (previous - sellers) + previous) // (2 * previous))::INT AS drop_pct
FROM monthly_steps
WHERE sellers < previous
ORDER BY sellers / previous, step_no

-- Each standing offer once per eligible pair.
-- uses: offer_base, eligible_pairs
SELECT offer_base.*, segment
FROM offer_base
JOIN eligible_pairs USING (cust_id, site)
WHERE month_id = strftime(month, '%Y%m')::INT

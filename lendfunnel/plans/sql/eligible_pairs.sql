-- Every pairing of a seller row with an online row of the same customer, site and month.
SELECT cust_id, site, month_id,
       CASE segment
           WHEN 'LONGTAIL' THEN '1.LONGTAIL'
           WHEN 'SMB' THEN '2.SMB'
           WHEN 'BIG SELLERS' THEN '3.BIG SELLERS'
       END AS segment
FROM seller_segments
JOIN seller_units USING (cust_id, site, month_id)
WHERE cust_type = 'SELLER' AND unit = 'online'

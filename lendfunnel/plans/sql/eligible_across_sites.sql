-- Customers who are a seller somewhere and online somewhere in the same month.
SELECT cust_id, month_id FROM seller_segments WHERE cust_type = 'SELLER'
INTERSECT
SELECT cust_id, month_id FROM seller_units WHERE unit = 'online'

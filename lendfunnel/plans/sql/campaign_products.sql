-- The promoted products in display order.
SELECT *
FROM (VALUES ('fixed_term', 1), ('sales_pct', 2), ('express', 3), ('seller_line', 4))
    AS t(product, product_no)

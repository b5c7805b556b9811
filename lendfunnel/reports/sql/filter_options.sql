-- uses: paired_offers, month_names
WITH found(dimension, value, label) AS (
    SELECT 'month', strftime(month, '%Y-%m'), month_name
    FROM paired_offers JOIN month_names ON month_no = month(month)
    UNION SELECT 'site', site, site FROM paired_offers
    UNION SELECT 'product', product, product FROM paired_offers
    UNION SELECT 'segment', segment, segment[3:] FROM paired_offers WHERE segment IS NOT NULL
)
SELECT dimension, value, row_number() OVER (PARTITION BY dimension ORDER BY value)::INT AS position,
       label
FROM found
UNION ALL
SELECT unnest(['month', 'site', 'product', 'segment']), 'ALL', 0, 'Todos'

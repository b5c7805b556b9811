-- uses: control_rows, month_names
SELECT dataset, site, month, month_name, count(*) AS cube_rows, sum(sellers)::BIGINT AS sellers,
       sum(originated)::BIGINT AS originated, sum(credit_usd)::BIGINT AS credit_usd
FROM control_rows
JOIN month_names ON month_no = month(month)
GROUP BY ALL

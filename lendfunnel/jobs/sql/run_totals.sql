-- uses: control_rows
SELECT DATE '2026-06-15' AS run_date, dataset, site, month, count(*) AS cube_rows,
       sum(sellers)::BIGINT AS sellers, sum(views)::BIGINT AS views,
       sum(simulator)::BIGINT AS simulator, sum(originated)::BIGINT AS originated,
       sum(credit_usd)::BIGINT AS credit_usd
FROM control_rows
GROUP BY ALL

-- uses: control_rows
SELECT dataset, DATE '2026-06-15' AS run_date, count(sellers) AS cube_rows,
       coalesce(sum(sellers), 0)::BIGINT AS sellers
FROM unnest(['monthly_cube', 'exposure_cube', 'cohort_cube', 'universe_cube']) AS t(dataset)
LEFT JOIN control_rows USING (dataset)
GROUP BY ALL

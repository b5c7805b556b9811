-- Every day of the reporting period, with its month.
SELECT day::DATE AS day, date_trunc('month', day)::DATE AS month
FROM generate_series(DATE '2026-01-21', DATE '2026-06-15', INTERVAL 1 DAY) AS t(day)

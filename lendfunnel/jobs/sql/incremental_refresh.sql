-- uses: run_totals loaded by 2026-05-31, run_totals loaded by 2026-06-01, run_totals
FROM run_totals_20260531
UNION ALL
FROM run_totals_20260601
UNION ALL
FROM run_totals

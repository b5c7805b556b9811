-- uses: cohort_totals as of 2026-05-15, cohort_totals
SELECT site, month, product, measure,
       coalesce(b.value, 0) AS value_before, coalesce(a.value, 0) AS value_after,
       value_after - value_before AS delta
FROM earlier_cohort_totals b
FULL JOIN cohort_totals a USING (site, month, product, measure)

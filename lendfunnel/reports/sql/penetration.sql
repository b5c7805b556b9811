-- uses: cohort_slices, universe_cube
WITH totals AS (
    SELECT s.site, s.month, product, segment, entity_type, offered, originated, credit_usd,
           coalesce(sum(all_offered), 0)::BIGINT AS all_offered,
           coalesce(sum(all_originated), 0)::BIGINT AS all_originated,
           coalesce(sum(all_credit_usd), 0)::BIGINT AS all_credit_usd
    FROM cohort_slices s
    LEFT JOIN universe_cube u
           ON s.site IN (u.site, 'ALL') AND s.month IN (strftime(u.month, '%Y-%m'), 'ALL')
    GROUP BY ALL
)
SELECT *,
       (2000 * offered + all_offered) // nullif(2 * all_offered, 0) / 10 AS offered_pct,
       (2000 * originated + all_originated) // nullif(2 * all_originated, 0) / 10
           AS originated_pct,
       CASE WHEN all_credit_usd > 0 THEN
           (2000 * credit_usd + sign(credit_usd) * all_credit_usd) // (2 * all_credit_usd) / 10
       END AS usd_pct
FROM totals

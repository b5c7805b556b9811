-- uses: monthly_cube, exposure_cube, cohort_cube, universe_cube, month_names
SELECT site, month, month_name,
       coalesce(monthly_offered, 0)::BIGINT AS monthly_offered,
       coalesce(monthly_originated, 0)::BIGINT AS monthly_originated,
       coalesce(views, 0)::BIGINT AS views,
       coalesce(clicks, 0)::BIGINT AS clicks,
       coalesce(cohort_offered, 0)::BIGINT AS cohort_offered,
       coalesce(cohort_originated, 0)::BIGINT AS cohort_originated,
       coalesce(cohort_credit_usd, 0)::BIGINT AS cohort_credit_usd,
       coalesce(all_offered, 0)::BIGINT AS all_offered,
       coalesce(all_originated, 0)::BIGINT AS all_originated,
       coalesce(all_credit_usd, 0)::BIGINT AS all_credit_usd
FROM (SELECT site, month, sum(offered) AS monthly_offered, sum(originated) AS monthly_originated
      FROM monthly_cube GROUP BY ALL)
FULL JOIN (SELECT site, month, max(views_all) AS views, sum(clicks) AS clicks
           FROM exposure_cube GROUP BY ALL) USING (site, month)
FULL JOIN (SELECT site, month, sum(offered) AS cohort_offered, sum(originated) AS cohort_originated,
                  sum(credit_usd) AS cohort_credit_usd
           FROM cohort_cube GROUP BY ALL) USING (site, month)
FULL JOIN universe_cube USING (site, month)
JOIN month_names ON month_no = month(month)

-- uses: monthly_cube, cohort_cube
WITH totals AS (
    SELECT site, month, product,
           sum(if(monthly, offered, 0))::BIGINT AS monthly_offered,
           sum(if(NOT monthly, offered, 0))::BIGINT AS cohort_offered,
           sum(if(monthly AND step >= 2, offered, 0))::BIGINT AS monthly_simulator,
           sum(if(NOT monthly AND step >= 2, offered, 0))::BIGINT AS cohort_simulator,
           sum(if(monthly, originated, 0))::BIGINT AS monthly_originated,
           sum(if(NOT monthly, originated, 0))::BIGINT AS cohort_originated,
           coalesce(sum(credit_usd) FILTER (monthly), 0)::BIGINT AS monthly_credit_usd,
           coalesce(sum(credit_usd) FILTER (NOT monthly), 0)::BIGINT AS cohort_credit_usd
    FROM (SELECT true AS monthly, * FROM monthly_cube
          UNION ALL BY NAME
          SELECT false AS monthly, * FROM cohort_cube)
    GROUP BY ALL
)
SELECT *,
       monthly_offered = cohort_offered AND monthly_originated = cohort_originated AS counts_agree
FROM totals

-- The cohort cube summed for every choice of the six filters.
-- uses: cohort_cube, cohort_rows_by_choice, campaign_sites, campaign_products
WITH choices AS (
    FROM (SELECT site FROM campaign_sites UNION SELECT 'ALL'),
         (SELECT strftime(month, '%Y-%m') AS month FROM cohort_cube UNION SELECT 'ALL'),
         (SELECT product FROM campaign_products UNION SELECT 'ALL'),
         (SELECT segment FROM cohort_cube WHERE segment IS NOT NULL UNION SELECT 'ALL'),
         (SELECT unnest(['person', 'company', 'ALL']) AS entity_type),
         (SELECT unnest(['NEW', 'OLD', 'ALL']) AS user_class)
)
SELECT choices.*, count(stage) AS cube_rows,
       coalesce(sum(offered), 0)::BIGINT AS offered,
       coalesce(sum(views), 0)::BIGINT AS views,
       coalesce(sum(clicks), 0)::BIGINT AS clicks,
       coalesce(sum(offered) FILTER (step >= 2), 0)::BIGINT AS simulator,
       coalesce(sum(offered) FILTER (step >= 3), 0)::BIGINT AS loan_amount,
       coalesce(sum(offered) FILTER (
           step >= 4 OR (step = 3 AND regexp_matches(path, 'term_selection|payments_detail'))
       ), 0)::BIGINT AS loan_term,
       coalesce(sum(offered) FILTER (step >= 4), 0)::BIGINT AS review,
       coalesce(sum(originated), 0)::BIGINT AS originated,
       coalesce(sum(offer_usd), 0)::BIGINT AS offer_usd,
       coalesce(sum(offer_lc), 0)::BIGINT AS offer_lc,
       coalesce(sum(credit_usd), 0)::BIGINT AS credit_usd,
       coalesce(sum(credit_lc), 0)::BIGINT AS credit_lc,
       coalesce(sum(originated) FILTER (first_credit = 1), 0)::BIGINT AS new_originated,
       coalesce(sum(originated) FILTER (first_credit = 0), 0)::BIGINT AS old_originated,
       coalesce(sum(credit_usd) FILTER (first_credit = 1), 0)::BIGINT AS new_usd,
       coalesce(sum(credit_usd) FILTER (first_credit = 0), 0)::BIGINT AS old_usd
FROM choices
LEFT JOIN cohort_rows_by_choice USING (site, month, product, segment, entity_type, user_class)
GROUP BY ALL

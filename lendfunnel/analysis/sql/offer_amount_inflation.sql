-- uses: eligible_offers, paired_offers, offer_outcomes
SELECT site, month, product,
       coalesce(once, 0)::DECIMAL(28, 2) AS offer_usd,
       coalesce(paired - once, 0)::DECIMAL(28, 2) AS added_by_snapshots,
       coalesce(reported - paired, 0)::DECIMAL(28, 2) AS added_by_credits,
       coalesce(reported, 0)::DECIMAL(28, 2) AS reported_usd
FROM (SELECT site, month, product, sum(amount_usd) AS once FROM eligible_offers GROUP BY ALL)
NATURAL JOIN (SELECT site, month, product, sum(amount_usd) AS paired
              FROM paired_offers GROUP BY ALL)
NATURAL JOIN (SELECT site, month, product, sum(offer_usd) AS reported
              FROM offer_outcomes GROUP BY ALL)

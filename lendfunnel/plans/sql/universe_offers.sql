-- DuckDB divides in floating point; the cast removes that noise before rounding.
-- uses: long_term_offers, express_offers, consumer_offers
SELECT site, month, count(DISTINCT cust_id) AS all_offered,
       round(fsum(amount_usd)::DECIMAL(38, 6))::BIGINT AS all_offer_usd
FROM (FROM long_term_offers
      UNION ALL BY NAME FROM express_offers
      UNION ALL BY NAME FROM consumer_offers)
GROUP BY ALL

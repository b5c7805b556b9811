-- Day minus rank is constant exactly along a run of consecutive days.
-- uses: live_offer_days
WITH spans AS (
    SELECT cust_id, site, min(day) AS span_start, max(day) AS span_end,
           count(DISTINCT day)::INT AS span_days
    FROM (SELECT *, day - dense_rank() OVER (PARTITION BY cust_id, site ORDER BY day)::INT AS run
          FROM live_offer_days)
    GROUP BY cust_id, site, run
)
SELECT *,
       (span_start - lag(span_end) OVER (PARTITION BY cust_id, site ORDER BY span_start) - 1)::INT
          AS gap_days
FROM spans

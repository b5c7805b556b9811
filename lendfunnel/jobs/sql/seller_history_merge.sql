-- Within one state, month number minus rank is constant exactly along a run of consecutive months.
-- uses: eligible_pairs
WITH states AS (
    SELECT cust_id, site, month_id, min(segment) AS segment,
           EXISTS (FROM eligible_pairs p
                   WHERE p.cust_id = s.cust_id AND p.site = s.site AND p.month_id = s.month_id)
               AS eligible
    FROM seller_segments s
    WHERE cust_id IS NOT NULL AND site IS NOT NULL
      AND regexp_full_match(month_id::TEXT, '[0-9]{4}(0[1-9]|1[0-2])')
    GROUP BY cust_id, site, month_id
), runs AS (
    SELECT *, month_id // 100 * 12 + month_id % 100
              - row_number() OVER (PARTITION BY cust_id, site, segment, eligible ORDER BY month_id)
              AS run
    FROM states
)
SELECT cust_id, site, min(month_id) AS from_month_id, max(month_id) AS to_month_id,
       segment, eligible, max(month_id) = (SELECT max(month_id) FROM states) AS is_current
FROM runs
GROUP BY cust_id, site, segment, eligible, run

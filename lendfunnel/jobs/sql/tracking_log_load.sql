-- uses: decoded_tracks
SELECT event_date,
       CASE WHEN cust_id IS NULL THEN 'no_user' WHEN is_object THEN 'loaded' ELSE 'bad_payload' END
           AS outcome,
       count(*) AS row_count,
       count(*) FILTER (component_id = 'credit_card') AS card_rows,
       count(*) FILTER (line_product = 'long_term') AS line_rows
FROM decoded_tracks
GROUP BY ALL

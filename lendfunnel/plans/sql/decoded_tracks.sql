-- The tracking log with the two payload values that the campaign reads.
SELECT usr.user_id AS cust_id, site, event_date, path, loaded_ts,
       json_type(payload) = 'OBJECT' AS is_object,
       json_extract_string(payload, '$.component_id') AS component_id,
       json_extract_string(payload, '$.credit_line.product') AS line_product
FROM (SELECT *, CASE WHEN json_valid(event_data) THEN event_data END AS payload FROM tracks)

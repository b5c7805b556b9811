SELECT usr.user_id AS cust_id, count(*) AS event_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM tracks
WHERE usr.user_id IS NOT NULL
GROUP BY usr.user_id
QUALIFY event_rows * 1000 >= total_rows

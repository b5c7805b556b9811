-- uses: monthly_cube, month_names
SELECT monthly_cube.* REPLACE (nullif(user_status, '') AS user_status), month_name
FROM monthly_cube
JOIN month_names ON month_no = month(month)

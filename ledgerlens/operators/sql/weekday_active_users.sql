-- Distinct acting users per ISO weekday from 2022-08-26 on.
SELECT CAST(isodow(CAST(time AS DATE)) AS INTEGER) AS weekday_number, count(DISTINCT user_id) AS unique_users
FROM user_actions WHERE CAST(time AS DATE) >= DATE '2022-08-26' GROUP BY 1

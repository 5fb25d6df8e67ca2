-- Distinct acting users per day.
SELECT CAST(time AS DATE) AS date, count(DISTINCT user_id) AS unique_users FROM user_actions GROUP BY 1

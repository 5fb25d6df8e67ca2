-- Each user's first day of any activity.
SELECT user_id, CAST(min(time) AS DATE) AS first_date FROM user_actions GROUP BY user_id

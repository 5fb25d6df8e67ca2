-- Every distinct action value of both logs with its row count and whether reports recognise it.
SELECT 'user_actions' AS source, action, count(*) AS rows, coalesce(action IN ('create_order', 'cancel_order'), false) AS canonical
FROM user_actions GROUP BY action
UNION ALL
SELECT 'courier_actions' AS source, action, count(*) AS rows, coalesce(action IN ('accept_order', 'deliver_order'), false) AS canonical
FROM courier_actions GROUP BY action

WITH a AS (SELECT DISTINCT action_id, user_id, item_id, ts, lower(trim(behavior)) AS b FROM user_actions
           WHERE user_id IS NOT NULL AND lower(trim(behavior)) IN ('cart', 'buy')),
n AS (SELECT *, lead(ts) OVER (PARTITION BY user_id, item_id ORDER BY ts, action_id) AS next_ts FROM a)
SELECT action_id AS cart_action_id, user_id, item_id, ts + 86400 AS due_ts
FROM n WHERE b = 'cart' AND (next_ts IS NULL OR next_ts - ts >= 86400) AND (SELECT max(ts) FROM user_actions) - ts >= 86400

WITH a AS (SELECT DISTINCT * FROM user_actions)
SELECT action_id, user_id, item_id, category_id, lower(trim(behavior)) AS behavior, ts,
       make_timestamp(ts * 1000000) AS event_time, client
FROM a
WHERE user_id IS NOT NULL AND category_id IS NOT NULL
  AND lower(trim(behavior)) IN ('pv', 'cart', 'fav', 'buy')

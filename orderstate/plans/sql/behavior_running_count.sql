SELECT action_id, behavior, row_number() OVER (PARTITION BY behavior ORDER BY ts, action_id) AS running_count
FROM (SELECT DISTINCT action_id, lower(trim(behavior)) AS behavior, ts FROM user_actions
      WHERE lower(trim(behavior)) IN ('pv', 'cart', 'fav', 'buy'))

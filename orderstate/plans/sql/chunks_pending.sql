WITH a AS (SELECT DISTINCT action_id, lower(trim(behavior)) AS behavior, ts FROM user_actions
           WHERE lower(trim(behavior)) IN ('pv', 'cart', 'fav', 'buy')),
p AS (SELECT *, row_number() OVER (PARTITION BY behavior ORDER BY ts, action_id) AS pos,
             count(*) OVER (PARTITION BY behavior) AS n FROM a)
SELECT behavior, action_id, pos FROM p WHERE pos > (n // 500) * 500

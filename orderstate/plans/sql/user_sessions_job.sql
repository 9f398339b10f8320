WITH a AS (SELECT DISTINCT action_id, user_id, item_id, ts, lower(trim(behavior)) AS b FROM user_actions WHERE user_id IS NOT NULL),
s AS (SELECT *, CASE WHEN ts - lag(ts) OVER w < 1800 THEN 0 ELSE 1 END AS opens FROM a WINDOW w AS (PARTITION BY user_id ORDER BY ts, action_id)),
n AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts, action_id) AS session FROM s)
SELECT user_id, arg_min(action_id, (ts, action_id)) AS first_action_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS actions,
       count(DISTINCT item_id) AS items, count(*) FILTER (WHERE b = 'buy') AS purchases
FROM n GROUP BY user_id, session

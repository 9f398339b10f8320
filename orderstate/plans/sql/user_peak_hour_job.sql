WITH a AS (SELECT DISTINCT action_id, user_id, ts FROM user_actions WHERE user_id IS NOT NULL),
c AS (SELECT user_id, ts, count(*) OVER (PARTITION BY user_id ORDER BY ts RANGE BETWEEN 3599 PRECEDING AND CURRENT ROW) AS n FROM a)
SELECT user_id, count(*) AS actions, max(n) AS peak_actions, arg_max(ts, (n, -ts)) AS peak_ts FROM c GROUP BY user_id

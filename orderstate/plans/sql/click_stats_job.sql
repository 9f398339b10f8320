WITH a AS (
  SELECT DISTINCT action_id, lower(trim(behavior)) AS behavior, category_id, ts FROM user_actions
  WHERE lower(trim(behavior)) IN ('pv', 'cart', 'fav', 'buy') AND category_id IS NOT NULL),
g AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w >= 604800 THEN 1 ELSE 0 END AS restart
  FROM a WINDOW w AS (PARTITION BY behavior, category_id ORDER BY ts, action_id)),
h AS (
  SELECT *, sum(restart) OVER (PARTITION BY behavior, category_id ORDER BY ts, action_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM g),
c AS (
  SELECT *, row_number() OVER (PARTITION BY behavior, category_id, run ORDER BY ts, action_id) AS count,
         row_number() OVER (PARTITION BY behavior ORDER BY ts, action_id) AS pos
  FROM h),
t AS (SELECT behavior, pos AS trigger_pos, action_id AS trigger_action_id, ts AS trigger_ts
      FROM c WHERE pos % 100 = 0)
SELECT behavior, trigger_pos, trigger_action_id, trigger_ts, category_id, count
FROM (
  SELECT t.behavior, t.trigger_pos, t.trigger_action_id, t.trigger_ts, c.category_id,
         arg_max(c.count, c.pos) AS count, arg_max(c.ts, c.pos) AS last_ts
  FROM t JOIN c ON c.behavior = t.behavior AND c.pos <= t.trigger_pos
  GROUP BY ALL)
WHERE trigger_ts - last_ts < 604800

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
         row_number() OVER (PARTITION BY behavior, category_id ORDER BY ts DESC, action_id DESC) AS back
  FROM h)
SELECT behavior, category_id, count, ts AS last_ts
FROM c WHERE back = 1 AND (SELECT max(ts) FROM a) - ts < 604800

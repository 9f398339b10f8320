WITH a AS (SELECT DISTINCT action_id, user_id, item_id, ts FROM user_actions WHERE lower(trim(behavior)) = 'pv'),
v AS (SELECT CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS day, item_id, count(*) AS views, count(DISTINCT user_id) AS viewers FROM a GROUP BY ALL),
r AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY views DESC, item_id) AS INT) AS rank, item_id, views, viewers FROM v)
SELECT * FROM r WHERE rank <= 10

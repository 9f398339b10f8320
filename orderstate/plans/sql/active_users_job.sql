WITH d AS (SELECT DISTINCT user_id, CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS day FROM user_actions WHERE user_id IS NOT NULL),
t AS (SELECT DISTINCT day FROM d)
SELECT t.day, count(DISTINCT user_id) FILTER (WHERE d.day = t.day) AS daily_users,
       count(DISTINCT user_id) FILTER (WHERE d.day > t.day - 7) AS weekly_users, count(DISTINCT user_id) AS monthly_users
FROM t JOIN d ON d.day <= t.day AND d.day > t.day - 30 GROUP BY t.day

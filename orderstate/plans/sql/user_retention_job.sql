WITH d AS (SELECT DISTINCT user_id, CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS day FROM user_actions WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(day) AS cohort_day FROM d GROUP BY user_id),
s AS (SELECT cohort_day, count(*) AS cohort_users FROM f GROUP BY cohort_day)
SELECT cohort_day, CAST(day - cohort_day AS INT) AS days_since, cohort_users, count(*) AS active_users
FROM d JOIN f USING (user_id) JOIN s USING (cohort_day) GROUP BY ALL

WITH a AS (SELECT DISTINCT action_id, CAST(make_timestamp(ts * 1000000) AS DATE) AS day, lower(trim(behavior)) AS behavior, category_id FROM user_actions),
d AS (SELECT day, min(action_id) AS first_id FROM a GROUP BY day),
c AS (SELECT d.day, (SELECT min(first_id) FROM d later WHERE later.day > d.day) AS closed_at FROM d)
SELECT day, behavior, category_id, count(*) FILTER (action_id < closed_at) AS published, count(*) AS corrected
FROM a JOIN c USING (day)
WHERE behavior IN ('pv', 'cart', 'fav', 'buy') AND category_id IS NOT NULL AND closed_at IS NOT NULL
GROUP BY ALL HAVING published < corrected

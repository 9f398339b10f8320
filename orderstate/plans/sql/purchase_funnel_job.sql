WITH a AS (SELECT DISTINCT action_id, user_id, category_id, ts, lower(trim(behavior)) AS b FROM user_actions
           WHERE user_id IS NOT NULL AND category_id IS NOT NULL),
v AS (SELECT DISTINCT user_id, category_id FROM a WHERE b = 'pv'),
c AS (SELECT DISTINCT x.user_id, x.category_id, y.ts, y.action_id FROM a x JOIN a y USING (user_id, category_id)
      WHERE x.b = 'pv' AND y.b = 'cart' AND (y.ts, y.action_id) > (x.ts, x.action_id)),
p AS (SELECT DISTINCT c.user_id, c.category_id FROM c JOIN a y USING (user_id, category_id)
      WHERE y.b = 'buy' AND (y.ts, y.action_id) > (c.ts, c.action_id))
SELECT category_id, count(*) AS viewers,
       count(*) FILTER (WHERE (user_id, category_id) IN (SELECT (user_id, category_id) FROM c)) AS carters,
       count(*) FILTER (WHERE (user_id, category_id) IN (SELECT (user_id, category_id) FROM p)) AS buyers
FROM v GROUP BY category_id

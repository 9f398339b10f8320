SELECT behavior, category_id, count(*) AS actions
FROM (SELECT DISTINCT action_id, lower(trim(behavior)) AS behavior, category_id FROM user_actions
      WHERE lower(trim(behavior)) IN ('pv', 'cart', 'fav', 'buy') AND category_id IS NOT NULL)
GROUP BY ALL

WITH a AS (SELECT DISTINCT * FROM user_actions)
SELECT action_id, behavior,
       CASE WHEN user_id IS NULL THEN 'null_user'
            WHEN category_id IS NULL THEN 'null_category'
            ELSE 'bad_behavior' END AS reason
FROM a
WHERE user_id IS NULL OR category_id IS NULL
   OR coalesce(lower(trim(behavior)) NOT IN ('pv', 'cart', 'fav', 'buy'), true)

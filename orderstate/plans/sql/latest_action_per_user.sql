SELECT user_id, action_id, behavior, item_id, ts
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, action_id DESC) AS back
      FROM (SELECT DISTINCT * FROM user_actions))
WHERE back = 1

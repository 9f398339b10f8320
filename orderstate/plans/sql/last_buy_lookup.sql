WITH a AS (SELECT DISTINCT action_id, user_id, item_id, ts, lower(trim(behavior)) AS s FROM user_actions
           WHERE user_id IS NOT NULL),
w AS (SELECT *,
        last_value(CASE WHEN s = 'buy' THEN item_id END IGNORE NULLS) OVER o AS w_item,
        last_value(CASE WHEN s = 'buy' THEN ts END IGNORE NULLS) OVER o AS w_ts
      FROM a WINDOW o AS (PARTITION BY user_id ORDER BY ts, action_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT action_id, user_id, ts, CASE WHEN ts - w_ts < 86400 THEN w_item END AS last_item
FROM w WHERE s = 'pv'

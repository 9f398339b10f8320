WITH a AS (SELECT DISTINCT action_id, user_id, item_id, ts, lower(trim(behavior)) AS s FROM user_actions
           WHERE user_id IS NOT NULL AND lower(trim(behavior)) IN ('pv', 'buy')),
p AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, action_id) AS p,
             coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, action_id) >= 86400, false) AS brk
      FROM a),
w AS (SELECT *,
        last_value(CASE WHEN s = 'buy' THEN p END IGNORE NULLS) OVER o AS wp,
        last_value(CASE WHEN s = 'buy' THEN item_id END IGNORE NULLS) OVER o AS w_item
      FROM p WINDOW o AS (PARTITION BY user_id ORDER BY ts, action_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT r.action_id, r.user_id, r.ts,
       CASE WHEN r.wp IS NOT NULL AND NOT EXISTS (
              SELECT 1 FROM p x WHERE x.user_id = r.user_id AND x.p > r.wp AND x.p <= r.p AND x.brk)
            THEN r.w_item END AS last_item
FROM w r WHERE r.s = 'pv'

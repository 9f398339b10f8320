WITH a AS (SELECT DISTINCT action_id, user_id, lower(trim(behavior)) AS symbol, ts FROM user_actions
           WHERE user_id IS NOT NULL AND lower(trim(behavior)) IN ('pv', 'cart', 'fav', 'buy')),
r AS (SELECT rule_id, first_symbol, second_symbol, active_from, epoch_us(created_at) AS created_us FROM pattern_rules WHERE applies_to = 'behavior'),
s AS (SELECT r.*, a.* FROM a JOIN r ON a.ts >= r.active_from AND a.ts * 1000000 >= r.created_us),
n AS (SELECT *, lead(CASE WHEN symbol = second_symbol THEN {'action_id': action_id, 'ts': ts} END IGNORE NULLS)
                OVER (PARTITION BY rule_id, user_id ORDER BY ts, action_id) AS second FROM s)
SELECT rule_id, user_id, action_id AS first_action_id, second.action_id AS second_action_id, ts AS first_ts, second.ts AS second_ts
FROM n WHERE symbol = first_symbol AND second IS NOT NULL

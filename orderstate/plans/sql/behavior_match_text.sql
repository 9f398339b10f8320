WITH r AS (SELECT * FROM pattern_rules WHERE applies_to = 'behavior'),
x AS (SELECT DISTINCT action_id, user_id, lower(trim(behavior)) AS s, ts FROM user_actions
      WHERE user_id IS NOT NULL AND lower(trim(behavior)) IN ('pv', 'cart', 'fav', 'buy')),
j AS (SELECT r.rule_id, r.first_symbol, r.second_symbol, x.* FROM x JOIN r
      ON x.s IN (r.first_symbol, r.second_symbol) AND x.ts >= r.active_from),
n AS (SELECT *,
        first_value(CASE WHEN s = second_symbol THEN action_id END IGNORE NULLS) OVER o AS second_action_id,
        first_value(CASE WHEN s = second_symbol THEN ts END IGNORE NULLS) OVER o AS second_ts
      FROM j WINDOW o AS (PARTITION BY rule_id, user_id ORDER BY ts, action_id
                          ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
SELECT rule_id, action_id AS first_action_id,
       'MATCH: Action{behavior=' || first_symbol || ', user=' || user_id || ', ts=' || ts || '} - Action{behavior='
       || second_symbol || ', user=' || user_id || ', ts=' || second_ts || '}' AS text
FROM n WHERE s = first_symbol AND second_action_id IS NOT NULL

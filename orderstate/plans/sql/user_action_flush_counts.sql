WITH a AS (SELECT DISTINCT action_id, user_id, ts FROM user_actions),
p AS (SELECT *, row_number() OVER (ORDER BY ts, action_id) AS pos FROM a),
f AS (SELECT *, CASE WHEN pos % 7 = 0 THEN 1 ELSE 0 END AS trig FROM p),
s AS (SELECT *, coalesce(sum(trig) OVER (PARTITION BY user_id ORDER BY pos
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg FROM f)
SELECT user_id, max(CASE WHEN trig = 1 THEN action_id END) AS trigger_action_id,
       max(CASE WHEN trig = 1 THEN pos END) AS trigger_pos,
       nullif(count(*) FILTER (WHERE trig = 0), 0) AS records
FROM s GROUP BY user_id, seg HAVING max(trig) = 1

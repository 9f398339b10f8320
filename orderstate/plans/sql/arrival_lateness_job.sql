WITH a AS (SELECT DISTINCT action_id, ts FROM user_actions),
l AS (SELECT greatest(coalesce(max(ts) OVER (ORDER BY action_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ts, 0), 0) AS late FROM a),
h AS (SELECT late // 3600 AS hours_late, count(*) AS actions, max(late) AS max_lateness FROM l GROUP BY 1)
SELECT *, CAST((SELECT coalesce(sum(actions), 0) FROM h g WHERE g.hours_late > h.hours_late) AS BIGINT) AS later_actions FROM h

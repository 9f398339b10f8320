WITH p AS (SELECT *, row_number() OVER (PARTITION BY letter ORDER BY seq) AS pos FROM (SELECT DISTINCT * FROM letter_numbers)),
s AS (SELECT *, pos % 10 = 0 AS trig, (pos - 1) // 10 AS seg FROM p),
g AS (SELECT letter, max(CASE WHEN trig THEN seq END) AS trigger_seq, max(CASE WHEN trig THEN pos END) AS trigger_pos,
             sum(number) FILTER (WHERE NOT trig) AS total, count(*) FILTER (WHERE NOT trig) AS records,
             max(number) FILTER (WHERE NOT trig) AS largest, avg(number) FILTER (WHERE NOT trig) AS mean,
             list(number ORDER BY seq) FILTER (WHERE NOT trig) AS buffer
      FROM s GROUP BY letter, seg HAVING bool_or(trig))
SELECT letter, trigger_seq, buffer, CAST(coalesce(total, 0) AS BIGINT) AS total FROM g

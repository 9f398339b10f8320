WITH p AS (SELECT *, row_number() OVER (ORDER BY seq) AS pos FROM (SELECT DISTINCT * FROM letter_numbers)),
f AS (SELECT *, pos % 1000 = 0 AS trig FROM p),
s AS (SELECT *, coalesce(sum(CAST(trig AS INT)) OVER (PARTITION BY letter ORDER BY pos
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg FROM f),
g AS (SELECT letter, max(CASE WHEN trig THEN seq END) AS trigger_seq, max(CASE WHEN trig THEN pos END) AS trigger_pos,
             sum(number) FILTER (WHERE true) AS total, count(*) FILTER (WHERE true) AS records
      FROM s GROUP BY letter, seg HAVING bool_or(trig))
SELECT letter, trigger_seq, trigger_pos, CAST(total AS BIGINT) AS total, records FROM g

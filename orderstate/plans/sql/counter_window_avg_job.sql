SELECT counter, max(seq) AS end_seq,
       CASE WHEN count(value) > 0 THEN CAST(sum(value) AS BIGINT) // count(value) END AS avg
FROM (SELECT *, row_number() OVER (PARTITION BY counter ORDER BY seq) AS pos FROM (SELECT DISTINCT * FROM counter_values))
GROUP BY counter, (pos - 1) // 2 HAVING count(*) = 2

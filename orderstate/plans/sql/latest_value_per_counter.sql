SELECT counter, seq AS last_seq, value, emitted_at
FROM (SELECT *, row_number() OVER (PARTITION BY counter ORDER BY seq DESC) AS back FROM (SELECT DISTINCT * FROM counter_values)) WHERE back = 1

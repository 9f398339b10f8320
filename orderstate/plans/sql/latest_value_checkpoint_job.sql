SELECT seq AS last_seq, counter, value FROM (SELECT DISTINCT * FROM counter_values) ORDER BY seq DESC LIMIT 1

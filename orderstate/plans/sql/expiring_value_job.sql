SELECT seq,
       CASE WHEN epoch_us(emitted_at) - epoch_us(lag(emitted_at) OVER o) < 1000000 THEN lag(counter) OVER o END AS state_counter,
       CASE WHEN epoch_us(emitted_at) - epoch_us(lag(emitted_at) OVER o) < 1000000 THEN lag(value) OVER o END AS state_value
FROM (SELECT DISTINCT * FROM counter_values) WINDOW o AS (ORDER BY emitted_at, seq)

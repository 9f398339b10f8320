SELECT seq, counter, value, emitted_at,
       epoch_us(emitted_at) - epoch_us(lag(emitted_at) OVER (ORDER BY emitted_at, seq)) AS gap_us
FROM (SELECT DISTINCT * FROM counter_values)

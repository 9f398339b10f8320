SELECT trigger_pos, seq, letter, number
FROM (SELECT *, row_number() OVER (ORDER BY seq) AS trigger_pos FROM (SELECT DISTINCT * FROM letter_numbers)) WHERE trigger_pos % 1000 = 0

SELECT seq, letter, row_number() OVER (PARTITION BY letter ORDER BY seq) AS running_count FROM (SELECT DISTINCT * FROM letter_numbers)

SELECT seq, letter, (pos - 1) // 500 AS chunk_id, (pos - 1) // 500 < n // 500 AS complete
FROM (SELECT *, row_number() OVER (PARTITION BY letter ORDER BY seq) AS pos,
             count(*) OVER (PARTITION BY letter) AS n FROM (SELECT DISTINCT * FROM letter_numbers))

SELECT seq, letter, number, (pos - 1) // 500 AS chunk_id
FROM (SELECT *, row_number() OVER (ORDER BY seq) AS pos, count(*) OVER () AS n
      FROM (SELECT DISTINCT * FROM letter_numbers))
WHERE (pos - 1) // 500 < n // 500

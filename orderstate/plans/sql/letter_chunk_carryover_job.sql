WITH a AS (SELECT DISTINCT seq, letter FROM letter_numbers),
r AS (SELECT *, CASE WHEN row_number() OVER (ORDER BY seq) <= (SELECT count(*) // 2 FROM a) THEN 1 ELSE 2 END AS run,
             (row_number() OVER (PARTITION BY letter ORDER BY seq) - 1) // 500 AS chunk_id FROM a)
SELECT letter, chunk_id, count(*) AS records, min(seq) AS first_seq, max(seq) AS last_seq,
       CAST(CASE WHEN count(*) = 500 THEN max(run) END AS INT) AS released_run
FROM r GROUP BY letter, chunk_id

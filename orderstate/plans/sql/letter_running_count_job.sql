WITH o AS (SELECT lane, max(checkpoint_id) AS checkpoint_id, count(DISTINCT subtask) AS subtasks,
             CAST(sum(partial_count) AS BIGINT) AS "offset"
      FROM (SELECT *, max(checkpoint_id) OVER (PARTITION BY lane) AS latest FROM (SELECT DISTINCT * FROM saved_counts))
      WHERE checkpoint_id = latest GROUP BY lane)
SELECT seq, letter, coalesce((SELECT "offset" FROM o WHERE lane IS NULL), 0)
       + row_number() OVER (ORDER BY seq) AS running_count
FROM (SELECT DISTINCT * FROM letter_numbers)

WITH s AS (SELECT DISTINCT checkpoint_id, lane, subtask, partial_count FROM saved_counts),
o AS (SELECT lane, sum(partial_count) AS n FROM s WHERE checkpoint_id = (SELECT max(checkpoint_id) FROM s t WHERE t.lane IS NOT DISTINCT FROM s.lane) GROUP BY lane),
l AS (SELECT letter, count(DISTINCT seq) AS n FROM letter_numbers GROUP BY letter),
u AS (SELECT false AS whole_stream, letter AS lane, n FROM l UNION ALL SELECT true, NULL, (SELECT coalesce(sum(n), 0) FROM l)
      UNION ALL SELECT lane IS NULL, lane, n FROM o)
SELECT whole_stream, lane, CAST(sum(n) AS BIGINT) AS saved_count FROM u GROUP BY whole_stream, lane

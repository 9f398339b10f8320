WITH r AS (SELECT * FROM pattern_rules WHERE applies_to = 'shape'),
x AS (SELECT DISTINCT item_seq, upper(trim(shape)) AS shape, upper(trim(color)) AS color FROM shape_items
      WHERE upper(trim(shape)) IN ('RECTANGLE', 'TRIANGLE', 'CIRCLE') AND upper(trim(color)) IN ('RED', 'GREEN', 'BLUE')),
j AS (SELECT r.rule_id, r.first_symbol, r.second_symbol, x.* FROM x JOIN r
      ON x.shape IN (r.first_symbol, r.second_symbol) AND x.item_seq >= r.active_from),
n AS (SELECT *,
        first_value(CASE WHEN shape = second_symbol THEN item_seq END IGNORE NULLS) OVER (
          PARTITION BY rule_id, color ORDER BY item_seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS second_seq
      FROM j),
g AS (SELECT rule_id, c.color FROM r, (VALUES ('RED'), ('GREEN'), ('BLUE')) AS c(color))
SELECT g.rule_id, g.color,
       count(n.item_seq) FILTER (WHERE n.second_seq IS NOT NULL) AS matches,
       count(n.item_seq) FILTER (WHERE n.second_seq IS NULL) AS pending
FROM g LEFT JOIN n ON n.rule_id = g.rule_id AND n.color = g.color AND n.shape = n.first_symbol
GROUP BY g.rule_id, g.color

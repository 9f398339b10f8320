WITH p AS (SELECT DISTINCT user_id, item_id FROM user_actions WHERE user_id IS NOT NULL AND lower(trim(behavior)) = 'buy'),
c AS (SELECT x.item_id, y.item_id AS other_item_id, count(*) AS users FROM p x JOIN p y USING (user_id)
      WHERE x.item_id <> y.item_id GROUP BY ALL),
r AS (SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY users DESC, other_item_id) AS INT) AS rank, other_item_id, users FROM c)
SELECT * FROM r WHERE rank <= 10

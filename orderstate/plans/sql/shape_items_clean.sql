SELECT DISTINCT item_seq, upper(trim(shape)) AS shape, upper(trim(color)) AS color FROM shape_items
WHERE upper(trim(shape)) IN ('RECTANGLE', 'TRIANGLE', 'CIRCLE') AND upper(trim(color)) IN ('RED', 'GREEN', 'BLUE')

-- needs: valid_orders
products AS (
    SELECT id AS product_id,
           list_concat(CASE WHEN coalesce(product_type, '') <> '' THEN [product_type] ELSE [] END,
                       CASE WHEN tags IS NULL OR tags = '' THEN []
                            ELSE list_filter(list_transform(string_split(tags, ', '), lambda p: regexp_replace(p, '^\s+|\s+$', '', 'g')),
                                             lambda p: p <> '') END) AS vals
    FROM shop_products
), lines AS (
    SELECT DISTINCT o.order_id, li.product_id FROM valid_orders o, unnest(o.line_items) AS u(li)
    WHERE li.product_id IS NOT NULL
), cats AS (
    SELECT l.order_id, list_sort(list_distinct(flatten(list(p.vals)))) AS cats
    FROM lines l JOIN products p ON p.product_id = l.product_id GROUP BY l.order_id
)
SELECT o.order_id, coalesce(c.cats, []) AS product_categories
FROM valid_orders o LEFT JOIN cats c ON c.order_id = o.order_id

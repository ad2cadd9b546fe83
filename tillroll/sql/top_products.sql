-- needs: valid_orders
lines AS (
    SELECT o.shop_id, o.order_id, li.product_id, coalesce(li.quantity, 1) AS qty
    FROM valid_orders o, unnest(o.line_items) AS u(li)
), per AS (
    SELECT l.shop_id, l.product_id, sum(l.qty) AS units, count(DISTINCT l.order_id) AS orders, any_value(p.title) AS title
    FROM lines l JOIN shop_products p ON p.id = l.product_id GROUP BY l.shop_id, l.product_id
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY shop_id ORDER BY units DESC, product_id) AS INTEGER) AS rank FROM per
)
SELECT shop_id, rank, product_id, title, CAST(units AS BIGINT) AS units, orders FROM ranked WHERE rank <= 10

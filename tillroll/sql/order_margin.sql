-- needs: financial_orders, valid_production
p AS (
    SELECT shop_id, shop_order_id, count(*) AS n, sum(product_cogs + shipping_cogs + tax_amount) AS cogs
    FROM valid_production WHERE shop_order_id IS NOT NULL GROUP BY shop_id, shop_order_id
), m AS (
    SELECT o.shop_id, o.order_id, coalesce(p.n, 0) AS production_orders, o.total AS total_revenue,
           coalesce(p.cogs, 0)::DECIMAL(18,2) AS cogs
    FROM financial_orders o LEFT JOIN p ON p.shop_id = o.shop_id AND p.shop_order_id = CAST(o.order_id AS VARCHAR)
)
SELECT shop_id, order_id, production_orders, total_revenue, cogs, (total_revenue - cogs)::DECIMAL(18,2) AS margin,
       CASE WHEN total_revenue > 0
            THEN (sign(CAST((total_revenue - cogs) * 100000 AS HUGEINT)) * ((2 * abs(CAST((total_revenue - cogs) * 100000 AS HUGEINT)) + CAST(total_revenue * 100 AS HUGEINT)) // (2 * CAST(total_revenue * 100 AS HUGEINT))) * 0.1)
            ELSE 0 END::DECIMAL(18,1) AS margin_percent
FROM m

-- needs: valid_production
m AS (
    SELECT production_id, revenue, product_cogs, shipping_cogs, tax_amount, shipping_revenue, len(line_items) AS lines,
           (product_cogs + shipping_cogs + tax_amount)::DECIMAL(18,2) AS total_cogs
    FROM valid_production
)
SELECT production_id, revenue AS total_revenue, product_cogs, shipping_cogs, tax_amount, total_cogs,
       (revenue - product_cogs)::DECIMAL(18,2) AS gross_profit,
       (revenue - total_cogs)::DECIMAL(18,2) AS net_profit,
       CASE WHEN revenue > 0 THEN (sign(CAST((revenue - product_cogs) * 100 AS HUGEINT) * 1000) * ((2 * abs(CAST((revenue - product_cogs) * 100 AS HUGEINT) * 1000) + (CAST((revenue) * 100 AS HUGEINT))) // (2 * (CAST((revenue) * 100 AS HUGEINT)))) * 0.1) ELSE 0 END::DECIMAL(18,1) AS gross_margin,
       CASE WHEN revenue > 0 THEN (sign(CAST((revenue - total_cogs) * 100 AS HUGEINT) * 1000) * ((2 * abs(CAST((revenue - total_cogs) * 100 AS HUGEINT) * 1000) + (CAST((revenue) * 100 AS HUGEINT))) // (2 * (CAST((revenue) * 100 AS HUGEINT)))) * 0.1) ELSE 0 END::DECIMAL(18,1) AS net_margin,
       shipping_revenue,
       CASE WHEN lines > 0 THEN (sign(CAST((product_cogs) * 100 AS HUGEINT)) * ((2 * abs(CAST((product_cogs) * 100 AS HUGEINT)) + (lines)) // (2 * (lines))) * 0.01) ELSE 0 END::DECIMAL(18,2) AS average_item_cost
FROM m

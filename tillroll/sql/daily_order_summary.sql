-- needs: financial_orders
g AS (SELECT shop_id, day, count(*) AS orders, sum(total) AS total_revenue FROM financial_orders GROUP BY shop_id, day)
SELECT shop_id, day, orders, total_revenue::DECIMAL(18,2) AS total_revenue,
       (sign(CAST(total_revenue * 100 AS HUGEINT)) * ((2 * abs(CAST(total_revenue * 100 AS HUGEINT)) + orders) // (2 * orders)) * 0.01)::DECIMAL(18,2) AS average_order_value
FROM g

-- needs: financial_orders
SELECT shop_id, customer_id,
       arg_min(order_id, (created_ts, order_id)) AS first_order_id,
       min(created_ts) AS first_order_ts, max(created_ts) AS last_order_ts,
       count(*) AS orders, sum(total_revenue)::DECIMAL(18,2) AS lifetime_revenue,
       sum(net_revenue)::DECIMAL(18,2) AS lifetime_net_revenue, count(*) > 1 AS repeat
FROM financial_orders WHERE customer_id IS NOT NULL GROUP BY shop_id, customer_id

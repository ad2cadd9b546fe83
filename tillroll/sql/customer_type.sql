-- needs: valid_orders
firsts AS (
    SELECT shop_id, customer_id, min(created_ts) AS first_ts FROM valid_orders
    WHERE customer_id IS NOT NULL GROUP BY shop_id, customer_id
)
SELECT o.order_id,
       CASE WHEN o.customer_id IS NULL THEN 'Guest'
            WHEN f.first_ts < o.created_ts THEN 'Returning Customer' ELSE 'New Customer' END AS customer_type
FROM valid_orders o LEFT JOIN firsts f ON f.shop_id = o.shop_id AND f.customer_id = o.customer_id

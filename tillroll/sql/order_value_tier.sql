-- needs: valid_orders
SELECT order_id, CASE WHEN total < 30 THEN 'Low' WHEN total <= 80 THEN 'Medium' ELSE 'High' END AS aov_category
FROM valid_orders

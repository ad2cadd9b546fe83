-- needs: latest_orders_assessed
SELECT shop_id, order_id, timezone('UTC', landed_at) AS landed_at, created_at, reject_reason
FROM latest_orders_assessed WHERE reject_reason IS NOT NULL

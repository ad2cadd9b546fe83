-- needs: valid_orders
SELECT shop_id, order_id, order_number, created_ts, day, subtotal, total, tax, discount, customer_id,
       timezone('UTC', landed_at) AS landed_at
FROM valid_orders

-- needs: valid_orders
SELECT shop_id, order_id, day FROM valid_orders

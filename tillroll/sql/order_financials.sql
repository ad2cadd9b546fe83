-- needs: financial_orders
SELECT order_id, total_revenue, subtotal, tax AS tax_amount, discount AS discount_amount, shipping_cost, net_revenue
FROM financial_orders

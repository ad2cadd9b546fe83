-- needs: financial_orders, valid_production
SELECT p.production_id, p.shop_id, p.shop_order_id, (p.product_cogs + p.shipping_cogs + p.tax_amount)::DECIMAL(18,2) AS total_cogs,
       CASE WHEN p.shop_order_id IS NULL OR p.shop_order_id = '' THEN 'no_link' ELSE 'unknown_order' END AS reason
FROM valid_production p
WHERE NOT EXISTS (SELECT 1 FROM financial_orders o WHERE o.shop_id = p.shop_id AND CAST(o.order_id AS VARCHAR) = p.shop_order_id)

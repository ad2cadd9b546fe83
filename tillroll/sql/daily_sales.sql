-- needs: shop_days, order_day_totals
SELECT d.shop_id, d.day,
       coalesce(t.sales, 0)::DECIMAL(18,2) AS shopify_sales,
       coalesce(t.orders, 0)::BIGINT AS shopify_orders,
       CASE WHEN coalesce(t.orders, 0) > 0 THEN (sign(CAST((t.sales) * 100 AS HUGEINT)) * ((2 * abs(CAST((t.sales) * 100 AS HUGEINT)) + (t.orders)) // (2 * (t.orders))) * 0.01) ELSE 0 END::DECIMAL(18,2) AS shopify_aov,
       coalesce(t.shipping, 0)::DECIMAL(18,2) AS shopify_shipping
FROM shop_days d LEFT JOIN order_day_totals t ON t.shop_id = d.shop_id AND t.day = d.day

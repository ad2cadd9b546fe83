-- needs: valid_orders
SELECT o.order_id,
       'session_' || substr(md5(CAST(o.order_id AS VARCHAR) || '_' || coalesce(CAST(o.customer_id AS VARCHAR), 'guest') || '_' || coalesce(s.domain, '')), 1, 12) AS session_id,
       CASE WHEN o.customer_id IS NOT NULL THEN 'returning_visitor' ELSE 'new_visitor' END AS visitor_type
FROM valid_orders o LEFT JOIN shops s ON s.shop_id = o.shop_id

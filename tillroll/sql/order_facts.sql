-- needs: financial_orders
firsts AS (
    SELECT shop_id, customer_id, min(created_ts) AS first_ts FROM valid_orders
    WHERE customer_id IS NOT NULL GROUP BY shop_id, customer_id
),
products AS (
    SELECT id AS product_id,
           list_concat(CASE WHEN coalesce(product_type, '') <> '' THEN [product_type] ELSE [] END,
                       CASE WHEN tags IS NULL OR tags = '' THEN []
                            ELSE list_filter(list_transform(string_split(tags, ', '), lambda p: regexp_replace(p, '^\s+|\s+$', '', 'g')),
                                             lambda p: p <> '') END) AS vals
    FROM shop_products
),
cats AS (
    SELECT l.order_id, list_sort(list_distinct(flatten(list(p.vals)))) AS cats
    FROM (SELECT DISTINCT o.order_id, li.product_id FROM financial_orders o, unnest(o.line_items) AS u(li)
          WHERE li.product_id IS NOT NULL) l
    JOIN products p ON p.product_id = l.product_id GROUP BY l.order_id
),
named AS (
    SELECT o.*,
           coalesce(nullif(o.customer.email, ''), nullif(o.contact_email, ''), nullif(o.email, ''), '') AS customer_email,
           CASE WHEN o.customer IS NOT NULL AND (coalesce(o.customer.first_name, '') <> '' OR coalesce(o.customer.last_name, '') <> '')
                THEN regexp_replace(coalesce(o.customer.first_name, '') || ' ' || coalesce(o.customer.last_name, ''), '^\s+|\s+$', '', 'g')
                WHEN coalesce(o.shipping_address.name, '') <> '' THEN o.shipping_address.name
                ELSE regexp_replace(coalesce(o.shipping_address.first_name, '') || ' ' || coalesce(o.shipping_address.last_name, ''), '^\s+|\s+$', '', 'g')
           END AS nm,
           list_filter(o.fulfillments, lambda f: f.status = 'success' AND f.created_at IS NOT NULL)[1].created_at AS done_text
    FROM financial_orders o
)
SELECT n.shop_id, CAST(n.order_id AS VARCHAR) AS order_id, n.order_number, n.created_at AS date_created,
       coalesce(n.financial_status, 'unknown') AS order_status, n.total_revenue, n.subtotal, n.tax AS tax_amount,
       n.shipping_cost, n.discount AS discount_amount, n.net_revenue, n.customer_email,
       CASE WHEN n.customer_id IS NULL THEN 'Guest' WHEN f.first_ts < n.created_ts THEN 'Returning Customer'
            ELSE 'New Customer' END AS customer_type,
       CASE WHEN n.nm = '' THEN 'Guest Customer #' || n.order_number ELSE n.nm END AS customer_name,
       coalesce(nullif(n.shipping_address.country, ''), 'Unknown') AS country,
       coalesce(nullif(n.shipping_address.province, ''), 'Unknown') AS state_province,
       coalesce(nullif(n.shipping_address.city, ''), 'Unknown') AS city,
       coalesce(c.cats, []) AS product_categories, CAST(len(n.line_items) AS BIGINT) AS items_count,
       'credit_card' AS payment_method, coalesce(n.fulfillment_status, 'unfulfilled') AS fulfillment_status,
       CASE WHEN n.tags IS NULL OR n.tags = '' THEN [] ELSE string_split(n.tags, ', ') END AS tags,
       coalesce(CAST(floor((epoch_us(timezone('UTC',
           CASE WHEN regexp_full_match(n.done_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
                THEN try_cast(n.done_text AS TIMESTAMPTZ) END)) - epoch_us(n.created_ts)) / 86400000000.0) AS BIGINT), 0) AS processing_days,
       CASE WHEN n.total < 30 THEN 'Low' WHEN n.total <= 80 THEN 'Medium' ELSE 'High' END AS aov_category,
       len(n.refunds) > 0 AS has_refund, 'web' AS traffic_source
FROM named n
LEFT JOIN firsts f ON f.shop_id = n.shop_id AND f.customer_id = n.customer_id
LEFT JOIN cats c ON c.order_id = n.order_id

-- needs: valid_orders
SELECT order_id, order_number, created_at AS date_created, coalesce(financial_status, 'unknown') AS order_status,
       coalesce(fulfillment_status, 'unfulfilled') AS fulfillment_status, CAST(len(line_items) AS BIGINT) AS items_count,
       CASE WHEN tags IS NULL OR tags = '' THEN [] ELSE string_split(tags, ', ') END AS tags,
       len(refunds) > 0 AS has_refund, 'credit_card' AS payment_method, 'web' AS traffic_source
FROM valid_orders

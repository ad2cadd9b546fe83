-- needs: valid_production
SELECT production_id, shop_id, shop_order_id, created_ts, written_day, sent_ts,
       coalesce(status, 'unknown') AS status, revenue AS total_price, shipping_revenue AS total_shipping,
       tax_amount AS total_tax, CAST(len(line_items) AS BIGINT) AS line_count
FROM valid_production

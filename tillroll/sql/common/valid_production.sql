valid_production AS (
    SELECT *, id AS production_id, metadata.shop_order_id AS shop_order_id,
           timezone('UTC', cts) AS created_ts,
           try_cast(substr(created_at, 1, 10) AS DATE) AS written_day,
           CASE WHEN regexp_full_match(sent_to_production_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})')
                THEN timezone('UTC', try_cast(sent_to_production_at AS TIMESTAMPTZ)) END AS sent_ts,
           (coalesce(total_price, 0) / 100)::DECIMAL(18,2) AS revenue,
           (coalesce(total_tax, 0) / 100)::DECIMAL(18,2) AS tax_amount,
           (coalesce(total_shipping, 0) / 100)::DECIMAL(18,2) AS shipping_revenue,
           (coalesce(list_sum(list_transform(line_items, lambda l: coalesce(l.cost, 0) * coalesce(l.quantity, 1))), 0) / 100)::DECIMAL(18,2) AS product_cogs,
           (coalesce(list_sum(list_transform(line_items, lambda l: coalesce(l.shipping_cost, 0) * coalesce(l.quantity, 1))), 0) / 100)::DECIMAL(18,2) AS shipping_cogs
    FROM (
        SELECT *, CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})')
                       THEN try_cast(created_at AS TIMESTAMPTZ) END AS cts
        FROM (SELECT * EXCLUDE (rn) FROM (
                SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) AS rn FROM production_orders)
              WHERE rn = 1)
    ) WHERE cts IS NOT NULL
)

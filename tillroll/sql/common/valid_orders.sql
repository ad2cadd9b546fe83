valid_orders AS (
    SELECT * EXCLUDE (cts, tax_v, discount_v),
           id AS order_id,
           timezone('UTC', cts) AS created_ts,
           CAST(timezone('UTC', cts) + INTERVAL 2 HOUR AS DATE) AS day,
           coalesce(tax_v, 0)::DECIMAL(18,2) AS tax,
           coalesce(discount_v, 0)::DECIMAL(18,2) AS discount,
           CASE WHEN customer.id <> 0 THEN customer.id END AS customer_id
    FROM (
        SELECT *,
            CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
                 THEN try_cast(created_at AS TIMESTAMPTZ) END AS cts,
            CASE WHEN regexp_full_match(trim(subtotal_price, ' '), '-?[0-9]+(\.[0-9]+)?')
                 THEN round(CAST(trim(subtotal_price, ' ') AS DECIMAL(38,18)), 2)::DECIMAL(18,2) END AS subtotal,
            CASE WHEN regexp_full_match(trim(total_price, ' '), '-?[0-9]+(\.[0-9]+)?')
                 THEN round(CAST(trim(total_price, ' ') AS DECIMAL(38,18)), 2)::DECIMAL(18,2) END AS total,
            CASE WHEN regexp_full_match(trim(total_tax, ' '), '-?[0-9]+(\.[0-9]+)?')
                 THEN round(CAST(trim(total_tax, ' ') AS DECIMAL(38,18)), 2)::DECIMAL(18,2) END AS tax_v,
            CASE WHEN regexp_full_match(trim(total_discounts, ' '), '-?[0-9]+(\.[0-9]+)?')
                 THEN round(CAST(trim(total_discounts, ' ') AS DECIMAL(38,18)), 2)::DECIMAL(18,2) END AS discount_v
        FROM (SELECT * EXCLUDE (rn) FROM (
                SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) AS rn FROM shop_orders)
              WHERE rn = 1)
    )
    WHERE cts IS NOT NULL AND subtotal IS NOT NULL AND total IS NOT NULL
      AND (total_tax IS NULL OR tax_v IS NOT NULL)
      AND (total_discounts IS NULL OR discount_v IS NOT NULL)
)

latest_orders_assessed AS (
    SELECT shop_id, id AS order_id, landed_at, created_at, shipping_lines,
        CASE WHEN NOT coalesce(regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})'), false)
                  OR try_cast(created_at AS TIMESTAMPTZ) IS NULL THEN 'bad_created_at'
             WHEN NOT coalesce(regexp_full_match(trim(subtotal_price, ' '), '-?[0-9]+(\.[0-9]+)?'), false) THEN 'bad_subtotal'
             WHEN NOT coalesce(regexp_full_match(trim(total_price, ' '), '-?[0-9]+(\.[0-9]+)?'), false) THEN 'bad_total'
             WHEN total_tax IS NOT NULL AND NOT regexp_full_match(trim(total_tax, ' '), '-?[0-9]+(\.[0-9]+)?') THEN 'bad_tax'
             WHEN total_discounts IS NOT NULL AND NOT regexp_full_match(trim(total_discounts, ' '), '-?[0-9]+(\.[0-9]+)?') THEN 'bad_discount'
        END AS reject_reason
    FROM (SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) AS rn FROM shop_orders) WHERE rn = 1)
)

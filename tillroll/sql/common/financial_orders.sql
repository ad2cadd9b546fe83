-- needs: valid_orders
financial_orders AS (
    SELECT *,
        total AS total_revenue,
        coalesce(list_sum(list_transform(shipping_lines, lambda s:
            CASE WHEN regexp_full_match(trim(s.price, ' '), '-?[0-9]+(\.[0-9]+)?')
                 THEN round(CAST(trim(s.price, ' ') AS DECIMAL(38,18)), 2) ELSE 0 END)), 0)::DECIMAL(18,2) AS shipping_cost,
        (total - discount)::DECIMAL(18,2) AS net_revenue
    FROM valid_orders
    WHERE NOT coalesce(list_bool_or(list_transform(shipping_lines, lambda s:
            s.price IS NOT NULL AND NOT regexp_full_match(trim(s.price, ' '), '-?[0-9]+(\.[0-9]+)?'))), false)
)

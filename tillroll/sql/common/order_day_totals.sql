-- needs: financial_orders
order_day_totals AS (
    SELECT shop_id, day, sum(subtotal) AS sales, count(*) AS orders, sum(shipping_cost) AS shipping,
           sum(discount) AS discounts,
           sum(coalesce(list_sum(list_transform(refunds, lambda r: coalesce(list_sum(list_transform(r.refund_line_items, lambda li:
               CASE WHEN regexp_full_match(trim(li.subtotal, ' '), '-?[0-9]+(\.[0-9]+)?')
                    THEN round(CAST(trim(li.subtotal, ' ') AS DECIMAL(38,18)), 2) ELSE 0 END)), 0))), 0)) AS refunds,
           sum(total * 0.029 + 0.30) AS fees
    FROM financial_orders GROUP BY shop_id, day
)

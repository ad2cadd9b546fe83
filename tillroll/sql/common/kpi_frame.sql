-- needs: shop_days, order_day_totals, valid_insights, valid_production, fx_as_of, financial_orders
customer_firsts AS (
    SELECT shop_id, customer_id, min(day) AS first_day FROM valid_orders
    WHERE customer_id IS NOT NULL GROUP BY shop_id, customer_id
),
customer_counts AS (
    SELECT c.shop_id, c.day,
           count(*) FILTER (WHERE f.first_day = c.day) AS new_customers,
           count(*) FILTER (WHERE f.first_day < c.day) AS returning_customers
    FROM (SELECT DISTINCT shop_id, customer_id, day FROM financial_orders WHERE customer_id IS NOT NULL) c
    JOIN customer_firsts f ON f.shop_id = c.shop_id AND f.customer_id = c.customer_id
    GROUP BY c.shop_id, c.day
),
production_costs AS (
    SELECT shop_id, written_day AS day, sum(product_cogs + shipping_cogs + tax_amount) AS cogs
    FROM valid_production WHERE written_day IS NOT NULL GROUP BY shop_id, written_day
),
kpi_wide AS (
    SELECT d.shop_id, d.day,
        coalesce(t.sales, 0)::DECIMAL(18,2) AS shopify_sales,
        coalesce(t.shipping, 0)::DECIMAL(18,2) AS shopify_shipping,
        CASE WHEN coalesce(t.discounts, 0) > 0 THEN -t.discounts ELSE 0 END::DECIMAL(18,2) AS shopify_discounts,
        CASE WHEN coalesce(t.refunds, 0) > 0 THEN -t.refunds ELSE 0 END::DECIMAL(18,2) AS shopify_refunds,
        round(coalesce(t.fees, 0), 2)::DECIMAL(18,2) AS shopify_fees,
        coalesce(t.orders, 0)::BIGINT AS shopify_orders,
        CASE WHEN coalesce(t.orders, 0) > 0
             THEN (sign(CAST(t.sales * 100 AS HUGEINT)) * ((2 * abs(CAST(t.sales * 100 AS HUGEINT)) + t.orders) // (2 * t.orders)) * 0.01)
             ELSE 0 END::DECIMAL(18,2) AS shopify_aov,
        coalesce(c.new_customers, 0)::BIGINT AS new_customers,
        coalesce(c.returning_customers, 0)::BIGINT AS returning_customers,
        coalesce(i.spend, 0)::DECIMAL(18,2) AS meta_ad_spend,
        coalesce(i.impressions, 0)::BIGINT AS meta_impressions,
        coalesce(i.clicks, 0)::BIGINT AS meta_clicks,
        coalesce(i.ctr, 0)::DECIMAL(18,2) AS meta_ctr,
        coalesce(i.cpc, 0)::DECIMAL(18,2) AS meta_cpc,
        CASE WHEN i.purchase_value > 0 AND i.spend > 0
             THEN (sign(CAST(i.purchase_value * 10000 AS HUGEINT)) * ((2 * abs(CAST(i.purchase_value * 10000 AS HUGEINT)) + CAST(i.spend * 100 AS HUGEINT)) // (2 * CAST(i.spend * 100 AS HUGEINT))) * 0.01)
             ELSE 0 END::DECIMAL(18,2) AS meta_roas,
        i.shop_id IS NOT NULL AS has_ads,
        coalesce(p.cogs, 0)::DECIMAL(18,2) AS printify_cogs,
        p.cogs IS NOT NULL AS has_costs,
        fx.exchange_rate
    FROM shop_days d
    LEFT JOIN order_day_totals t ON t.shop_id = d.shop_id AND t.day = d.day
    LEFT JOIN customer_counts c ON c.shop_id = d.shop_id AND c.day = d.day
    LEFT JOIN valid_insights i ON i.shop_id = d.shop_id AND i.day = d.day
    LEFT JOIN production_costs p ON p.shop_id = d.shop_id AND p.day = d.day
    LEFT JOIN fx_as_of fx ON fx.day = d.day
),
kpi_frame AS (
    SELECT *,
        CASE WHEN shopify_sales <= 0 AND shopify_orders <= 0 THEN CASE WHEN isodow(day) IN (6, 7) THEN NULL ELSE 'weekday_zero' END
             WHEN shopify_sales < 0 THEN 'negative_sales'
             WHEN shopify_orders < 0 THEN 'negative_orders'
             WHEN shopify_orders > 0 AND (shopify_aov <= 0 OR shopify_aov > 1000) THEN 'suspicious_aov' END AS reject_reason,
        -- Profit in EUR cents times 10^6 is exact: ((sales - cogs) * r - spend).
        CASE WHEN exchange_rate > 0 THEN (sign(CAST(meta_ad_spend * 100 AS HUGEINT) * 1000000) * ((2 * abs(CAST(meta_ad_spend * 100 AS HUGEINT) * 1000000) + (CAST(exchange_rate * 1000000 AS HUGEINT))) // (2 * (CAST(exchange_rate * 1000000 AS HUGEINT)))) * 0.01) ELSE meta_ad_spend END::DECIMAL(18,2) AS meta_ad_spend_usd,
        CASE WHEN exchange_rate > 0 THEN (sign((CAST((shopify_sales - printify_cogs) * 100 AS HUGEINT) * CAST(exchange_rate * 1000000 AS HUGEINT) - CAST(meta_ad_spend * 100 AS HUGEINT) * 1000000)) * ((2 * abs((CAST((shopify_sales - printify_cogs) * 100 AS HUGEINT) * CAST(exchange_rate * 1000000 AS HUGEINT) - CAST(meta_ad_spend * 100 AS HUGEINT) * 1000000)) + (CAST(exchange_rate * 1000000 AS HUGEINT))) // (2 * (CAST(exchange_rate * 1000000 AS HUGEINT)))) * 0.01) ELSE shopify_sales - meta_ad_spend - printify_cogs END::DECIMAL(18,2) AS profit_usd,
        CASE WHEN exchange_rate > 0 THEN (sign((CAST((shopify_sales - printify_cogs) * 100 AS HUGEINT) * CAST(exchange_rate * 1000000 AS HUGEINT) - CAST(meta_ad_spend * 100 AS HUGEINT) * 1000000)) * ((2 * abs((CAST((shopify_sales - printify_cogs) * 100 AS HUGEINT) * CAST(exchange_rate * 1000000 AS HUGEINT) - CAST(meta_ad_spend * 100 AS HUGEINT) * 1000000)) + (1000000)) // (2 * (1000000))) * 0.01) ELSE shopify_sales - meta_ad_spend - printify_cogs END::DECIMAL(18,2) AS profit_eur
    FROM kpi_wide
)

-- needs: valid_production
p AS (
    SELECT v.*, s.title AS shop_name, (product_cogs + shipping_cogs + tax_amount)::DECIMAL(18,2) AS total_cogs,
           len(line_items) AS lines, epoch_us(sent_ts) - epoch_us(created_ts) AS us,
           list_filter(line_items, lambda l: l.product_id IS NOT NULL AND l.product_id <> '') AS titled,
           trim(coalesce(address_to.first_name, '') || ' ' || coalesce(address_to.last_name, '')) AS nm
    FROM valid_production v LEFT JOIN shops s ON s.shop_id = v.shop_id
), q AS (
    SELECT *, list_transform(titled, lambda l: coalesce(nullif(l.title, ''), 'Product ' || substr(l.product_id, 1, 8))) AS product_titles,
           coalesce(CAST(titled[1].print_provider_id AS VARCHAR), '') AS print_provider
    FROM p
), r AS (SELECT *, lower(array_to_string(product_titles, ' ')) AS txt FROM q)
SELECT production_id AS order_id, shop_id, created_at AS date, coalesce(shop_order_id, '') AS shopify_order_id,
       coalesce(status, 'unknown') AS status, coalesce(fulfilment_type, 'ordinary') AS fulfillment_type, print_provider,
       shop_name, coalesce(metadata.order_type, 'regular') AS order_type, revenue AS total_revenue, product_cogs,
       shipping_cogs, total_cogs, tax_amount, (revenue - product_cogs)::DECIMAL(18,2) AS gross_profit,
       (revenue - total_cogs)::DECIMAL(18,2) AS net_profit,
       CASE WHEN revenue > 0 THEN (sign(CAST((revenue - product_cogs) * 100000 AS HUGEINT)) * ((2 * abs(CAST((revenue - product_cogs) * 100000 AS HUGEINT)) + CAST(revenue * 100 AS HUGEINT)) // (2 * CAST(revenue * 100 AS HUGEINT))) * 0.1) ELSE 0 END::DECIMAL(18,1) AS gross_margin,
       CASE WHEN revenue > 0 THEN (sign(CAST((revenue - total_cogs) * 100000 AS HUGEINT)) * ((2 * abs(CAST((revenue - total_cogs) * 100000 AS HUGEINT)) + CAST(revenue * 100 AS HUGEINT)) // (2 * CAST(revenue * 100 AS HUGEINT))) * 0.1) ELSE 0 END::DECIMAL(18,1) AS net_margin,
       shipping_revenue, CAST(lines AS BIGINT) AS items_count,
       CASE WHEN lines > 0 THEN (sign(CAST(product_cogs * 100 AS HUGEINT)) * ((2 * abs(CAST(product_cogs * 100 AS HUGEINT)) + lines) // (2 * lines)) * 0.01) ELSE 0 END::DECIMAL(18,2) AS average_item_cost,
       created_at, coalesce(sent_to_production_at, '') AS sent_to_production,
       (sign(us) * ((2 * abs(us) * 10 + 3600000000) // (2 * 3600000000)) * 0.1)::DECIMAL(18,1) AS lead_time_hours,
       CASE WHEN sent_to_production_at IS NOT NULL AND sent_to_production_at <> '' THEN 'complete' ELSE 'pending' END AS processing_status,
       coalesce(shipping_method, 'standard') AS shipping_method, product_titles,
       list_transform(product_titles, lambda t: '') AS blueprint_ids, CAST(lines AS BIGINT) AS variant_count,
       CASE WHEN contains(txt, 'shirt') OR contains(txt, 't-shirt') OR contains(txt, 'tee') THEN 'shirt'
            WHEN contains(txt, 'hoodie') OR contains(txt, 'sweatshirt') THEN 'hoodie'
            WHEN contains(txt, 'mug') OR contains(txt, 'cup') THEN 'mug'
            WHEN contains(txt, 'poster') OR contains(txt, 'print') THEN 'poster'
            WHEN contains(txt, 'bag') OR contains(txt, 'tote') THEN 'bag'
            WHEN contains(txt, 'case') OR contains(txt, 'phone') THEN 'phone_case'
            WHEN contains(txt, 'sticker') OR contains(txt, 'decal') THEN 'sticker' ELSE 'other' END AS primary_category,
       CASE print_provider WHEN '39' THEN 'Printful' WHEN '110' THEN 'SPOD' WHEN '329' THEN 'Printify Express'
            WHEN '1' THEN 'Gooten' WHEN '3' THEN 'T-Shirt and Sons' WHEN '5' THEN 'DJ (EU)' WHEN '99' THEN 'Awkward Styles'
            ELSE 'Provider ' || print_provider END AS provider_name,
       CASE WHEN us IS NULL THEN 'unknown' WHEN us <= 24 * 3600000000 THEN 'fast'
            WHEN us <= 72 * 3600000000 THEN 'average' ELSE 'slow' END AS provider_performance,
       CASE WHEN nm = '' THEN 'Unknown' ELSE nm END AS customer_name, coalesce(address_to.country, 'Unknown') AS customer_country,
       coalesce(address_to.region, '') AS customer_state,
       CASE WHEN address_to.country IS NULL OR address_to.country = '' THEN 'unknown'
            WHEN address_to.country IN ('United States', 'US', 'USA') THEN 'domestic' ELSE 'international' END AS shipping_zone
FROM r

-- needs: valid_production
z AS (
    SELECT shop_id, revenue, shipping_cogs, (product_cogs + shipping_cogs + tax_amount) AS total_cogs,
           CASE WHEN address_to.country IS NULL OR address_to.country = '' THEN 'unknown'
                WHEN address_to.country IN ('United States', 'US', 'USA') THEN 'domestic' ELSE 'international' END AS shipping_zone
    FROM valid_production
), g AS (
    SELECT shop_id, shipping_zone, count(*) AS orders, sum(revenue) AS revenue, sum(shipping_cogs) AS shipping_cogs,
           sum(total_cogs) AS total_cogs, sum(revenue - total_cogs) AS net_profit
    FROM z GROUP BY shop_id, shipping_zone
)
SELECT shop_id, shipping_zone, orders, revenue::DECIMAL(18,2) AS revenue, shipping_cogs::DECIMAL(18,2) AS shipping_cogs,
       total_cogs::DECIMAL(18,2) AS total_cogs, net_profit::DECIMAL(18,2) AS net_profit,
       CASE WHEN revenue > 0 THEN (sign(CAST(net_profit * 100000 AS HUGEINT)) * ((2 * abs(CAST(net_profit * 100000 AS HUGEINT)) + CAST(revenue * 100 AS HUGEINT)) // (2 * CAST(revenue * 100 AS HUGEINT))) * 0.1) ELSE 0 END::DECIMAL(18,1) AS net_margin
FROM g

-- needs: valid_production
p AS (
    SELECT *, (product_cogs + shipping_cogs + tax_amount) AS total_cogs,
           epoch_us(sent_ts) - epoch_us(created_ts) AS us,
           coalesce(CAST(list_filter(line_items, lambda l: l.product_id IS NOT NULL AND l.product_id <> '')[1].print_provider_id AS VARCHAR), '') AS pp
    FROM valid_production
), n AS (
    SELECT *, CASE pp WHEN '39' THEN 'Printful' WHEN '110' THEN 'SPOD' WHEN '329' THEN 'Printify Express'
            WHEN '1' THEN 'Gooten' WHEN '3' THEN 'T-Shirt and Sons' WHEN '5' THEN 'DJ (EU)' WHEN '99' THEN 'Awkward Styles'
            ELSE 'Provider ' || pp END AS provider_name,
           CASE WHEN us IS NULL THEN 'unknown' WHEN us <= 24 * 3600000000 THEN 'fast'
                WHEN us <= 72 * 3600000000 THEN 'average' ELSE 'slow' END AS rating
    FROM p
)
SELECT provider_name, date_trunc('month', written_day)::DATE AS month, count(*) AS orders,
       count(*) FILTER (WHERE rating = 'fast') AS fast, count(*) FILTER (WHERE rating = 'average') AS average,
       count(*) FILTER (WHERE rating = 'slow') AS slow, count(*) FILTER (WHERE rating = 'unknown') AS unknown,
       avg(us / 3600000000.0) AS mean_lead_time_hours,
       sum(total_cogs)::DECIMAL(18,2) AS total_cogs, sum(revenue - total_cogs)::DECIMAL(18,2) AS net_profit,
       CASE WHEN sum(revenue) > 0 THEN CAST(sum(revenue - total_cogs) AS DOUBLE) / CAST(sum(revenue) AS DOUBLE) * 100 END AS net_margin
FROM n GROUP BY 1, 2

-- needs: valid_production
p AS (
    SELECT production_id,
           coalesce(CAST(list_filter(line_items, lambda l: l.product_id IS NOT NULL AND l.product_id <> '')[1].print_provider_id AS VARCHAR), '') AS print_provider
    FROM valid_production
)
SELECT production_id, print_provider,
       CASE print_provider WHEN '39' THEN 'Printful' WHEN '110' THEN 'SPOD' WHEN '329' THEN 'Printify Express'
            WHEN '1' THEN 'Gooten' WHEN '3' THEN 'T-Shirt and Sons' WHEN '5' THEN 'DJ (EU)' WHEN '99' THEN 'Awkward Styles'
            ELSE 'Provider ' || print_provider END AS provider_name
FROM p

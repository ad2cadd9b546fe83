SELECT id AS product_id, shop_id, coalesce(product_type, '') AS product_type,
       CASE WHEN tags IS NULL OR tags = '' THEN []
            ELSE list_filter(list_transform(string_split(tags, ', '), lambda p: regexp_replace(p, '^\s+|\s+$', '', 'g')),
                             lambda p: p <> '') END AS tags
FROM shop_products

-- needs: valid_production
t AS (
    SELECT production_id,
           list_transform(list_filter(line_items, lambda l: l.product_id IS NOT NULL AND l.product_id <> ''),
                          lambda l: coalesce(nullif(l.title, ''), 'Product ' || substr(l.product_id, 1, 8))) AS product_titles
    FROM valid_production
), x AS (SELECT *, lower(array_to_string(product_titles, ' ')) AS txt FROM t)
SELECT production_id, product_titles,
       CASE WHEN contains(txt, 'shirt') OR contains(txt, 't-shirt') OR contains(txt, 'tee') THEN 'shirt'
            WHEN contains(txt, 'hoodie') OR contains(txt, 'sweatshirt') THEN 'hoodie'
            WHEN contains(txt, 'mug') OR contains(txt, 'cup') THEN 'mug'
            WHEN contains(txt, 'poster') OR contains(txt, 'print') THEN 'poster'
            WHEN contains(txt, 'bag') OR contains(txt, 'tote') THEN 'bag'
            WHEN contains(txt, 'case') OR contains(txt, 'phone') THEN 'phone_case'
            WHEN contains(txt, 'sticker') OR contains(txt, 'decal') THEN 'sticker'
            ELSE 'other' END AS primary_category
FROM x

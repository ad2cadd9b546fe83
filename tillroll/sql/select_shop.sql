-- needs: valid_production
first_shop AS (SELECT shop_id FROM shops ORDER BY position, shop_id LIMIT 1)
SELECT production_id, shop_id FROM valid_production WHERE shop_id IN (SELECT shop_id FROM first_shop)

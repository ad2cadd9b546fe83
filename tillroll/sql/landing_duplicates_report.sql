-- needs: payout_nodes
SELECT 'shop_orders' AS table_name, count(*) AS rows, count(DISTINCT id) AS records,
       count(*) - count(DISTINCT (id, landed_at)) AS exact_copies, count(DISTINCT (id, landed_at)) - count(DISTINCT id) AS superseded
FROM shop_orders
UNION ALL
SELECT 'production_orders', count(*), count(DISTINCT id), count(*) - count(DISTINCT (id, landed_at)),
       count(DISTINCT (id, landed_at)) - count(DISTINCT id)
FROM production_orders
UNION ALL
SELECT 'ad_insights', count(*), count(DISTINCT (shop_id, day)), count(*) - count(DISTINCT (shop_id, day, landed_at)),
       count(DISTINCT (shop_id, day, landed_at)) - count(DISTINCT (shop_id, day))
FROM ad_insights
UNION ALL
SELECT 'payouts', count(*), count(DISTINCT json_extract_string(node, '$.legacyResourceId')),
       count(*) - count(DISTINCT CAST(json(node) AS VARCHAR)),
       count(DISTINCT CAST(json(node) AS VARCHAR)) - count(DISTINCT json_extract_string(node, '$.legacyResourceId'))
FROM payout_nodes

-- needs: latest_orders_assessed, financial_orders, valid_production, payout_nodes, latest_payouts
keys AS (
    SELECT 'orders' AS database, CAST(order_id AS VARCHAR) AS record_key,
           order_id IN (SELECT order_id FROM financial_orders) AS usable
    FROM latest_orders_assessed
    UNION ALL
    SELECT 'production_orders', id, id IN (SELECT production_id FROM valid_production)
    FROM (SELECT DISTINCT id FROM production_orders)
    UNION ALL
    SELECT 'payouts', payout_id, payout_id IN (SELECT payout_id FROM latest_payouts)
    FROM (SELECT DISTINCT payout_id FROM assessed_payouts)
), stored AS (
    SELECT DISTINCT database, title FROM sink_pages WHERE NOT archived
), counted AS (
    SELECT k.database, count(*) AS total, count(*) FILTER (WHERE NOT usable) AS failed,
           count(*) FILTER (WHERE usable AND s.title IS NULL) AS successful
    FROM keys k LEFT JOIN stored s ON s.database = k.database AND s.title = k.record_key
    WHERE k.record_key IS NOT NULL AND k.record_key <> ''
    GROUP BY k.database
), dbs AS (SELECT unnest(['orders', 'production_orders', 'payouts']) AS database)
SELECT d.database, coalesce(successful, 0) AS successful,
       coalesce(total, 0) - coalesce(failed, 0) - coalesce(successful, 0) AS skipped,
       coalesce(failed, 0) AS failed, coalesce(total, 0) AS total, coalesce(failed, 0) = 0 AS run_ok
FROM dbs d LEFT JOIN counted c ON c.database = d.database

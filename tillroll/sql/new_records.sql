-- needs: financial_orders, valid_production, latest_payouts
batch AS (
    SELECT 'orders' AS database, CAST(order_id AS VARCHAR) AS record_key FROM financial_orders
    UNION ALL SELECT 'production_orders', production_id FROM valid_production
    UNION ALL SELECT 'payouts', payout_id FROM latest_payouts
)
SELECT DISTINCT b.database, b.record_key FROM batch b
WHERE b.record_key IS NOT NULL AND b.record_key <> ''
  AND NOT EXISTS (SELECT 1 FROM sink_pages p WHERE NOT p.archived AND p.database = b.database AND p.title = b.record_key)

-- needs: latest_orders_assessed, financial_orders, latest_insights, payout_nodes, latest_payouts
reasons AS (
    SELECT 'shop_orders' AS source, reject_reason AS reason FROM latest_orders_assessed WHERE reject_reason IS NOT NULL
    UNION ALL SELECT 'shop_orders', 'bad_shipping_price' FROM valid_orders WHERE order_id NOT IN (SELECT order_id FROM financial_orders)
    UNION ALL SELECT 'production_orders', 'bad_created_at' FROM (
        SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) AS rn FROM production_orders) WHERE rn = 1)
        WHERE NOT coalesce(regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})'), false)
           OR try_cast(created_at AS TIMESTAMPTZ) IS NULL
    UNION ALL SELECT 'ad_insights', 'bad_number' FROM latest_insights
        WHERE spend IS NULL OR impressions IS NULL OR clicks IS NULL OR ctr IS NULL OR cpc IS NULL
    UNION ALL SELECT 'payout_responses', reject_reason FROM assessed_responses WHERE reject_reason IS NOT NULL
    UNION ALL SELECT 'payouts', 'bad_amount' FROM assessed_payouts WHERE payout_id NOT IN (SELECT payout_id FROM latest_payouts)
), totals AS (
    SELECT 'shop_orders' AS source, count(DISTINCT id) AS n FROM shop_orders
    UNION ALL SELECT 'production_orders', count(DISTINCT id) FROM production_orders
    UNION ALL SELECT 'ad_insights', count(DISTINCT (shop_id, day)) FROM ad_insights
    UNION ALL SELECT 'payout_responses', count(*) FROM payout_responses
    UNION ALL SELECT 'payouts', count(DISTINCT json_extract_string(node, '$.legacyResourceId')) FROM payout_nodes
)
SELECT r.source, r.reason, count(*) AS quarantined, CAST(count(*) AS DOUBLE) / any_value(t.n) AS share
FROM reasons r JOIN totals t ON t.source = r.source GROUP BY r.source, r.reason

-- needs: latest_payouts
SELECT payout_id, shop_id, strftime(issued_ts, '%Y-%m-%dT%H:%M:%S+00:00') AS settlement_date,
       strftime(issued_ts, '%Y-%m-%d') AS settlement_date_formatted, status AS payout_status, transaction_type,
       charges_gross AS gross_sales, charges_fee AS processing_fee, net_amount,
       CASE WHEN charges_gross > 0
            THEN (sign(CAST(charges_fee * 1000000 AS HUGEINT)) * ((2 * abs(CAST(charges_fee * 1000000 AS HUGEINT)) + CAST(charges_gross * 100 AS HUGEINT)) // (2 * CAST(charges_gross * 100 AS HUGEINT))) * 0.01)
            ELSE 0 END::DECIMAL(18,2) AS fee_rate_percent,
       currency, refunds_fee_gross AS refunds_gross, refunds_fee, adjustments_gross, adjustments_fee,
       reserved_funds_fee, reserved_funds_gross, retried_payouts_fee, retried_payouts_gross,
       'graphql_payout' AS data_source, TIMESTAMP '2026-01-01 00:00:00' AS extraction_timestamp,
       graphql_id AS payout_graphql_id
FROM latest_payouts

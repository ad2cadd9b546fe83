-- needs: latest_payouts
g AS (
    SELECT shop_id, currency, count(*) AS total_payouts, sum(charges_gross) AS gross, sum(charges_fee) AS fees,
           sum(net_amount) AS net, sum(refunds_fee_gross) AS refunds, sum(adjustments_gross) AS adjustments
    FROM latest_payouts GROUP BY shop_id, currency
), label AS (
    SELECT strftime(min(issued_ts), '%Y-%m-%d') || ' to ' || strftime(max(issued_ts), '%Y-%m-%d') AS date_range
    FROM latest_payouts
), rows_ AS (
    SELECT shop_id, currency, total_payouts, gross::DECIMAL(18,2) AS total_gross_sales,
           fees::DECIMAL(18,2) AS total_processing_fees, net::DECIMAL(18,2) AS total_net_amount,
           CASE WHEN gross > 0 THEN (sign(CAST(fees * 1000000 AS HUGEINT)) * ((2 * abs(CAST(fees * 1000000 AS HUGEINT)) + CAST(gross * 100 AS HUGEINT)) // (2 * CAST(gross * 100 AS HUGEINT))) * 0.01)
                ELSE 0 END::DECIMAL(18,2) AS average_fee_rate,
           refunds::DECIMAL(18,2) AS total_refunds, adjustments::DECIMAL(18,2) AS total_adjustments
    FROM g
    UNION ALL
    SELECT shop_id, NULL, 0, 0, 0, 0, 0, 0, 0 FROM shops WHERE shop_id NOT IN (SELECT shop_id FROM latest_payouts)
)
SELECT r.*, l.date_range FROM rows_ r, label l

-- needs: latest_payouts
stored AS (SELECT DISTINCT title FROM sink_pages WHERE database = 'payouts' AND NOT archived),
fresh AS (SELECT * FROM latest_payouts WHERE payout_id <> '' AND payout_id NOT IN (SELECT title FROM stored)),
g AS (
    SELECT currency, count(*) AS new_payouts, sum(charges_gross) AS total_gross, sum(charges_fee) AS total_fees,
           sum(net_amount) AS total_net, sum(refunds_fee_gross) AS total_refunds, sum(adjustments_gross) AS total_adjustments
    FROM fresh GROUP BY currency
)
SELECT currency, new_payouts, total_gross::DECIMAL(18,2) AS total_gross, total_fees::DECIMAL(18,2) AS total_fees,
       total_net::DECIMAL(18,2) AS total_net, total_refunds::DECIMAL(18,2) AS total_refunds,
       total_adjustments::DECIMAL(18,2) AS total_adjustments,
       CASE WHEN total_gross > 0
            THEN (sign(CAST(total_fees * 1000000 AS HUGEINT)) * ((2 * abs(CAST(total_fees * 1000000 AS HUGEINT)) + CAST(total_gross * 100 AS HUGEINT)) // (2 * CAST(total_gross * 100 AS HUGEINT))) * 0.01)
            ELSE 0 END::DECIMAL(18,2) AS fee_rate
FROM g

-- needs: latest_payouts
SELECT payout_id, graphql_id, shop_id, issued_ts, status, transaction_type, net_amount, charges_gross, charges_fee,
       refunds_fee_gross, refunds_fee, adjustments_gross, adjustments_fee, reserved_funds_gross, reserved_funds_fee,
       retried_payouts_gross, retried_payouts_fee, currency
FROM latest_payouts

-- needs: latest_payouts
SELECT row_number() OVER (ORDER BY issued_ts DESC, CAST(payout_id AS DECIMAL(38,0)), payout_id) AS position,
       payout_id, strftime(issued_ts, '%Y-%m-%d') AS settlement_date_formatted, charges_gross AS gross_sales,
       net_amount, currency, status AS payout_status, transaction_type
FROM latest_payouts WHERE CAST(issued_ts AS DATE) >= DATE '2025-12-31' - INTERVAL 7 DAY

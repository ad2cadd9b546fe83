-- needs: payout_nodes
typed_nodes AS (
    SELECT response_id, shop_id, landed_at, position,
           json_extract_string(node, '$.legacyResourceId') AS payout_id,
           json_extract_string(node, '$.id') AS graphql_id,
           json_extract_string(node, '$.issuedAt') AS issued_text,
           json_extract_string(node, '$.status') AS status,
           json_extract_string(node, '$.transactionType') AS transaction_type,
           json_extract_string(node, '$.net.amount') AS net_amount,
           json_extract_string(node, '$.summary.chargesGross.amount') AS charges_gross,
           json_extract_string(node, '$.summary.chargesFee.amount') AS charges_fee,
           json_extract_string(node, '$.summary.refundsFeeGross.amount') AS refunds_fee_gross,
           json_extract_string(node, '$.summary.refundsFee.amount') AS refunds_fee,
           json_extract_string(node, '$.summary.adjustmentsGross.amount') AS adjustments_gross,
           json_extract_string(node, '$.summary.adjustmentsFee.amount') AS adjustments_fee,
           json_extract_string(node, '$.summary.reservedFundsGross.amount') AS reserved_funds_gross,
           json_extract_string(node, '$.summary.reservedFundsFee.amount') AS reserved_funds_fee,
           json_extract_string(node, '$.summary.retriedPayoutsGross.amount') AS retried_payouts_gross,
           json_extract_string(node, '$.summary.retriedPayoutsFee.amount') AS retried_payouts_fee,
           json_extract_string(node, '$.summary.chargesGross.currencyCode') AS currency
    FROM payout_nodes
),
newest_nodes AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY payout_id ORDER BY landed_at DESC, response_id DESC, position) AS rn
        FROM typed_nodes) WHERE rn = 1
),
assessed_payouts AS (
    SELECT payout_id, graphql_id, shop_id, landed_at,
           CASE WHEN regexp_full_match(issued_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
                THEN timezone('UTC', try_cast(issued_text AS TIMESTAMPTZ)) END AS issued_ts,
           status, transaction_type,
           CASE WHEN regexp_full_match(trim(net_amount, ' '), '-?[0-9]+(\.[0-9]+)?') THEN round(CAST(trim(net_amount, ' ') AS DECIMAL(38,18)), 2)::DECIMAL(18,2) END AS net_amount,
           CASE WHEN regexp_full_match(trim(charges_gross, ' '), '-?[0-9]+(\.[0-9]+)?') THEN round(CAST(trim(charges_gross, ' ') AS DECIMAL(38,18)), 2)::DECIMAL(18,2) END AS charges_gross,
           CASE WHEN regexp_full_match(trim(charges_fee, ' '), '-?[0-9]+(\.[0-9]+)?') THEN round(CAST(trim(charges_fee, ' ') AS DECIMAL(38,18)), 2)::DECIMAL(18,2) END AS charges_fee,
           CASE WHEN regexp_full_match(trim(refunds_fee_gross, ' '), '-?[0-9]+(\.[0-9]+)?') THEN round(CAST(trim(refunds_fee_gross, ' ') AS DECIMAL(38,18)), 2)::DECIMAL(18,2) END AS refunds_fee_gross,
           CASE WHEN regexp_full_match(trim(refunds_fee, ' '), '-?[0-9]+(\.[0-9]+)?') THEN round(CAST(trim(refunds_fee, ' ') AS DECIMAL(38,18)), 2)::DECIMAL(18,2) END AS refunds_fee,
           CASE WHEN regexp_full_match(trim(adjustments_gross, ' '), '-?[0-9]+(\.[0-9]+)?') THEN round(CAST(trim(adjustments_gross, ' ') AS DECIMAL(38,18)), 2)::DECIMAL(18,2) END AS adjustments_gross,
           CASE WHEN regexp_full_match(trim(adjustments_fee, ' '), '-?[0-9]+(\.[0-9]+)?') THEN round(CAST(trim(adjustments_fee, ' ') AS DECIMAL(38,18)), 2)::DECIMAL(18,2) END AS adjustments_fee,
           CASE WHEN regexp_full_match(trim(reserved_funds_gross, ' '), '-?[0-9]+(\.[0-9]+)?') THEN round(CAST(trim(reserved_funds_gross, ' ') AS DECIMAL(38,18)), 2)::DECIMAL(18,2) END AS reserved_funds_gross,
           CASE WHEN regexp_full_match(trim(reserved_funds_fee, ' '), '-?[0-9]+(\.[0-9]+)?') THEN round(CAST(trim(reserved_funds_fee, ' ') AS DECIMAL(38,18)), 2)::DECIMAL(18,2) END AS reserved_funds_fee,
           CASE WHEN regexp_full_match(trim(retried_payouts_gross, ' '), '-?[0-9]+(\.[0-9]+)?') THEN round(CAST(trim(retried_payouts_gross, ' ') AS DECIMAL(38,18)), 2)::DECIMAL(18,2) END AS retried_payouts_gross,
           CASE WHEN regexp_full_match(trim(retried_payouts_fee, ' '), '-?[0-9]+(\.[0-9]+)?') THEN round(CAST(trim(retried_payouts_fee, ' ') AS DECIMAL(38,18)), 2)::DECIMAL(18,2) END AS retried_payouts_fee,
           currency
    FROM newest_nodes
),
latest_payouts AS (
    SELECT * FROM assessed_payouts WHERE issued_ts IS NOT NULL AND net_amount IS NOT NULL AND charges_gross IS NOT NULL AND charges_fee IS NOT NULL AND refunds_fee_gross IS NOT NULL AND refunds_fee IS NOT NULL AND adjustments_gross IS NOT NULL AND adjustments_fee IS NOT NULL AND reserved_funds_gross IS NOT NULL AND reserved_funds_fee IS NOT NULL AND retried_payouts_gross IS NOT NULL AND retried_payouts_fee IS NOT NULL
)

-- needs: financial_orders, latest_payouts
o AS (
    SELECT f.shop_id, date_trunc('month', f.day)::DATE AS month, s.currency, sum(f.total) AS order_total,
           sum(f.total * 0.029 + 0.30) AS fees
    FROM financial_orders f JOIN shops s ON s.shop_id = f.shop_id GROUP BY 1, 2, 3
), p AS (
    SELECT shop_id, date_trunc('month', CAST(issued_ts AS DATE))::DATE AS month, currency,
           sum(charges_gross) AS gross, sum(charges_fee) AS pfees, sum(net_amount) AS net
    FROM latest_payouts GROUP BY 1, 2, 3
), j AS (
    SELECT coalesce(o.shop_id, p.shop_id) AS shop_id, coalesce(o.month, p.month) AS month,
           coalesce(o.currency, p.currency) AS currency,
           coalesce(o.order_total, 0)::DECIMAL(18,2) AS order_total, round(coalesce(o.fees, 0), 2)::DECIMAL(18,2) AS estimated_fees,
           coalesce(p.gross, 0)::DECIMAL(18,2) AS payout_gross, coalesce(p.pfees, 0)::DECIMAL(18,2) AS payout_fees,
           coalesce(p.net, 0)::DECIMAL(18,2) AS payout_net
    FROM o FULL OUTER JOIN p ON o.shop_id = p.shop_id AND o.month = p.month AND o.currency IS NOT DISTINCT FROM p.currency
)
SELECT *, (order_total - payout_gross)::DECIMAL(18,2) AS gross_gap, (estimated_fees - payout_fees)::DECIMAL(18,2) AS fee_gap FROM j

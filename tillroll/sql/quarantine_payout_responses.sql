-- needs: payout_nodes
SELECT response_id, shop_id, timezone('UTC', landed_at) AS landed_at, reject_reason, body
FROM assessed_responses WHERE reject_reason IS NOT NULL

assessed_responses AS (
    SELECT response_id, shop_id, landed_at, body,
           CASE WHEN NOT coalesce(json_valid(body), false) THEN 'bad_json'
                WHEN json_type(body) = 'OBJECT' AND list_contains(json_keys(body), 'errors') THEN 'api_error' END AS reject_reason
    FROM payout_responses
),
response_nodes AS (
    SELECT response_id, shop_id, landed_at,
           list_concat(
               coalesce(CASE WHEN json_type(body) = 'OBJECT'
                             THEN CAST(json_extract(body, '$.data.shopifyPaymentsAccount.payouts.edges[*].node') AS JSON[]) END, []),
               coalesce(CASE WHEN json_type(body) = 'OBJECT' THEN [json_extract(body, '$.data.node')] END, [])) AS nodes
    FROM assessed_responses WHERE reject_reason IS NULL
),
payout_nodes AS (
    SELECT response_id, shop_id, landed_at, i AS position, nodes[i] AS node
    FROM response_nodes, unnest(range(1, len(nodes) + 1)) AS t(i)
    WHERE nodes[i] IS NOT NULL AND json_type(nodes[i]) <> 'NULL'
)

-- needs: valid_orders
firsts AS (
    SELECT order_id, created_ts,
           list_filter(fulfillments, lambda f: f.status = 'success' AND f.created_at IS NOT NULL)[1].created_at AS done_text
    FROM valid_orders
)
SELECT order_id,
       coalesce(CAST(floor((epoch_us(timezone('UTC',
           CASE WHEN regexp_full_match(done_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
                THEN try_cast(done_text AS TIMESTAMPTZ) END)) - epoch_us(created_ts)) / 86400000000.0) AS BIGINT), 0) AS processing_days
FROM firsts

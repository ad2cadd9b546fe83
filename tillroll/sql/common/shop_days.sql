-- needs: valid_orders
shop_days AS (
    SELECT s.shop_id, CAST(d.generate_series AS DATE) AS day
    FROM shops s,
         (SELECT min(day) AS lo, max(day) AS hi FROM valid_orders) b,
         generate_series(CAST(greatest(b.lo, s.opened_on) AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) d
)

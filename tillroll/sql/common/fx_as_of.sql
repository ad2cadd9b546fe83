-- needs: shop_days
fx_daily AS (
    SELECT day, CAST(rates['EUR'] AS DECIMAL(18,6)) AS eur_per_usd
    FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY fetched_at DESC) AS rn FROM fx_rates) WHERE rn = 1
),
fx_as_of AS (
    SELECT d.day, r.day AS rate_day,
           CASE WHEN r.day IS NULL THEN 1 ELSE coalesce(r.eur_per_usd, 0) END::DECIMAL(18,6) AS exchange_rate
    FROM (SELECT DISTINCT day FROM shop_days) d
    LEFT JOIN fx_daily r ON r.day = (SELECT max(x.day) FROM fx_daily x WHERE x.day <= d.day)
)

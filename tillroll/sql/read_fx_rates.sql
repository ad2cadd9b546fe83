SELECT day, CAST(rates['EUR'] AS DECIMAL(18,6)) AS eur_per_usd
FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY fetched_at DESC) AS rn FROM fx_rates)
WHERE rn = 1

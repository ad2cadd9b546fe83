latest_insights AS (
    SELECT shop_id, day,
        CASE WHEN d.spend IS NULL THEN 0 WHEN regexp_full_match(trim(d.spend, ' '), '-?[0-9]+(\.[0-9]+)?')
             THEN round(CAST(trim(d.spend, ' ') AS DECIMAL(38,18)), 2)::DECIMAL(18,2) END AS spend,
        CASE WHEN d.impressions IS NULL THEN 0 WHEN regexp_full_match(trim(d.impressions, ' '), '[0-9]+')
             THEN CAST(trim(d.impressions, ' ') AS BIGINT) END AS impressions,
        CASE WHEN d.clicks IS NULL THEN 0 WHEN regexp_full_match(trim(d.clicks, ' '), '[0-9]+')
             THEN CAST(trim(d.clicks, ' ') AS BIGINT) END AS clicks,
        CASE WHEN d.ctr IS NULL THEN 0 WHEN regexp_full_match(trim(d.ctr, ' '), '-?[0-9]+(\.[0-9]+)?')
             THEN round(CAST(trim(d.ctr, ' ') AS DECIMAL(38,18)), 2)::DECIMAL(18,2) END AS ctr,
        CASE WHEN d.cpc IS NULL THEN 0 WHEN regexp_full_match(trim(d.cpc, ' '), '-?[0-9]+(\.[0-9]+)?')
             THEN round(CAST(trim(d.cpc, ' ') AS DECIMAL(38,18)), 2)::DECIMAL(18,2) END AS cpc,
        coalesce(CASE WHEN regexp_full_match(trim(list_filter(d.actions, lambda a: a.action_type = 'purchase')[1].value, ' '), '-?[0-9]+(\.[0-9]+)?')
                      THEN round(CAST(trim(list_filter(d.actions, lambda a: a.action_type = 'purchase')[1].value, ' ') AS DECIMAL(38,18)), 2) END, 0)::DECIMAL(18,2) AS purchase_value
    FROM (
        SELECT shop_id, day, data[1] AS d FROM (
            SELECT *, row_number() OVER (PARTITION BY shop_id, day ORDER BY landed_at DESC) AS rn FROM ad_insights)
        WHERE rn = 1 AND len(data) > 0
    )
)

-- needs: valid_production
d AS (SELECT production_id, sent_to_production_at, epoch_us(sent_ts) - epoch_us(created_ts) AS us FROM valid_production)
SELECT production_id,
       (sign(us) * ((2 * abs(us) * 10 + 3600000000) // (2 * 3600000000)) * 0.1)::DECIMAL(18,1) AS lead_time_hours,
       CASE WHEN us IS NULL THEN 'unknown' WHEN us <= 24 * 3600000000 THEN 'fast'
            WHEN us <= 72 * 3600000000 THEN 'average' ELSE 'slow' END AS provider_performance,
       CASE WHEN sent_to_production_at IS NOT NULL AND sent_to_production_at <> '' THEN 'complete' ELSE 'pending' END AS processing_status
FROM d

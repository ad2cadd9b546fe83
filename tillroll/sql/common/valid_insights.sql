-- needs: latest_insights
valid_insights AS (
    SELECT * FROM latest_insights
    WHERE spend IS NOT NULL AND impressions IS NOT NULL AND clicks IS NOT NULL AND ctr IS NOT NULL AND cpc IS NOT NULL
)

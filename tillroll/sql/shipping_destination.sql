-- needs: valid_production
n AS (
    SELECT production_id, address_to AS a,
           trim(coalesce(address_to.first_name, '') || ' ' || coalesce(address_to.last_name, '')) AS nm
    FROM valid_production
)
SELECT production_id, CASE WHEN nm = '' THEN 'Unknown' ELSE nm END AS customer_name,
       coalesce(a.country, 'Unknown') AS customer_country, coalesce(a.region, '') AS customer_state,
       CASE WHEN a.country IS NULL OR a.country = '' THEN 'unknown'
            WHEN a.country IN ('United States', 'US', 'USA') THEN 'domestic' ELSE 'international' END AS shipping_zone
FROM n

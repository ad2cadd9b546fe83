-- needs: valid_orders
SELECT order_id,
       coalesce(nullif(shipping_address.country, ''), 'Unknown') AS country,
       coalesce(nullif(shipping_address.province, ''), 'Unknown') AS state_province,
       coalesce(nullif(shipping_address.city, ''), 'Unknown') AS city
FROM valid_orders

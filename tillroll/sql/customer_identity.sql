-- needs: valid_orders
n AS (
    SELECT order_id, order_number, customer, shipping_address AS a,
           coalesce(nullif(customer.email, ''), nullif(contact_email, ''), nullif(email, ''), '') AS customer_email,
           regexp_replace(coalesce(customer.first_name, '') || ' ' || coalesce(customer.last_name, ''), '^\s+|\s+$', '', 'g') AS customer_joined,
           regexp_replace(coalesce(shipping_address.first_name, '') || ' ' || coalesce(shipping_address.last_name, ''), '^\s+|\s+$', '', 'g') AS address_joined
    FROM valid_orders
), picked AS (
    SELECT order_id, order_number, customer_email,
           CASE WHEN customer IS NOT NULL AND (coalesce(customer.first_name, '') <> '' OR coalesce(customer.last_name, '') <> '')
                THEN customer_joined
                WHEN coalesce(a.name, '') <> '' THEN a.name
                ELSE address_joined END AS nm
    FROM n
)
SELECT order_id, customer_email, CASE WHEN nm = '' THEN 'Guest Customer #' || order_number ELSE nm END AS customer_name
FROM picked

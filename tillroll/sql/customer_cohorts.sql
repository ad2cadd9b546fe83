-- needs: financial_orders
m AS (
    SELECT shop_id, customer_id, date_trunc('month', day)::DATE AS month, sum(total) AS revenue
    FROM financial_orders WHERE customer_id IS NOT NULL GROUP BY 1, 2, 3
), c AS (
    SELECT *, min(month) OVER (PARTITION BY shop_id, customer_id) AS cohort FROM m
), s AS (
    SELECT shop_id, cohort, count(*) AS cohort_size FROM c WHERE month = cohort GROUP BY 1, 2
)
SELECT c.shop_id, c.cohort, CAST(date_diff('month', c.cohort, c.month) AS INTEGER) AS months_since,
       count(*) AS active_customers, s.cohort_size, sum(c.revenue)::DECIMAL(18,2) AS revenue
FROM c JOIN s ON s.shop_id = c.shop_id AND s.cohort = c.cohort
GROUP BY c.shop_id, c.cohort, months_since, s.cohort_size

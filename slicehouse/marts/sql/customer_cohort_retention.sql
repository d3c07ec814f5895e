WITH weeks AS (
    SELECT customer_id, CAST(date_trunc('week', order_date) AS DATE) AS order_week
    FROM src_orders
    WHERE order_date IS NOT NULL
), members AS (
    SELECT customer_id, min(order_week) AS cohort_week FROM weeks GROUP BY customer_id
), cohorts AS (
    SELECT cohort_week, count(*) AS cohort_size FROM members GROUP BY cohort_week
)
SELECT cohort_week, CAST((order_week - cohort_week) // 7 AS INTEGER) AS week_offset,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention
FROM weeks JOIN members USING (customer_id) JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, order_week, cohort_size

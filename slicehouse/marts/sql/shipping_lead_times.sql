WITH modes AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
           lower(trim(ship_mode, ' ')) AS ship_mode, count(*) AS order_count,
           count(*) FILTER (ship_date >= order_date) AS n,
           list_sort(list(CAST(ship_date - order_date AS INTEGER)) FILTER (ship_date >= order_date))
               AS leads
    FROM src_orders
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT order_month, ship_mode, order_count, n AS usable_count, list_avg(leads) AS mean_days,
       leads[(50 * n + 99) // 100] AS median_days, leads[(90 * n + 99) // 100] AS p90_days
FROM modes

WITH delays AS (
    SELECT execution_date,
           epoch_us(processed_dttm - INTERVAL 3 HOUR) - epoch_us(last_update) AS delay
    FROM stg_products
), slices AS (
    SELECT execution_date, count(*) AS n,
           list_sort(list(delay // 1000000 - if(delay % 1000000 < 0, 1, 0))) AS lags
    FROM delays
    GROUP BY execution_date
)
SELECT execution_date, n AS row_count, lags[(50 * n + 99) // 100] AS median_lag,
       lags[(95 * n + 99) // 100] AS p95_lag, lags[n] AS max_lag
FROM slices

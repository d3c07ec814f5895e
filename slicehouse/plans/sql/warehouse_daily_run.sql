WITH earlier_versions AS (
    SELECT DISTINCT id, execution_date FROM stg_products WHERE execution_date < DATE '2022-04-30'
), stored AS (
    SELECT 'stg.products' AS target, execution_date FROM stg_products
    UNION ALL SELECT 'stg.customers', execution_date FROM stg_customers
    UNION ALL SELECT 'stg.orders', execution_date FROM stg_orders
    UNION ALL SELECT 'dds.products', execution_date FROM earlier_versions
), offered AS (
    SELECT 'stg.products' AS target, last_update, true AS takes_midnight, false AS closes
    FROM src_products
    UNION ALL SELECT 'stg.currencies', last_update, true, false FROM src_currencies
    UNION ALL SELECT 'stg.customers', last_update, false, false FROM src_customers
    UNION ALL SELECT 'stg.orders', last_update, false, false FROM src_orders
    UNION ALL SELECT 'stg.order_items', last_update, false, false FROM src_order_items
    UNION ALL SELECT 'dds.products', last_update, true, id IN (SELECT id FROM earlier_versions)
    FROM src_products
), fates AS (
    SELECT target, if(execution_date = DATE '2022-04-30', 'deleted', 'kept') AS fate, false AS closes
    FROM stored
    UNION ALL
    SELECT target, 'inserted', closes
    FROM offered
    WHERE CAST(last_update AS DATE) = DATE '2022-04-30'
      AND (takes_midnight OR last_update > TIMESTAMP '2022-04-30')
    UNION ALL
    SELECT unnest(['stg.products', 'stg.customers', 'stg.orders', 'stg.order_items',
                   'stg.currencies', 'dds.products']), NULL, false
)
SELECT target,
       count(*) FILTER (fate = 'deleted') AS rows_deleted,
       count(*) FILTER (fate = 'inserted') AS rows_inserted,
       count(*) FILTER (closes) AS rows_closed,
       count(*) FILTER (fate IN ('kept', 'inserted')) AS rows_after
FROM fates
GROUP BY target

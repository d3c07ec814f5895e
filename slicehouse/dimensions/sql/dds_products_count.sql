SELECT count(*) AS row_count FROM (SELECT DISTINCT id, execution_date FROM stg_products)

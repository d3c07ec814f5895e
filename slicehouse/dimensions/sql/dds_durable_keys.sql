SELECT id, min(execution_date) AS first_staged,
       row_number() OVER (ORDER BY min(execution_date), id) AS sk
FROM stg_products
GROUP BY id

SELECT id, name, category, sub_category, CAST(last_update AS DATE) AS valid_from,
       if(id IN (SELECT id FROM src_products), NULL, DATE '2022-04-30') AS valid_to,
       id NOT IN (SELECT id FROM src_products) AS is_deleted
FROM stg_products
QUALIFY row_number() OVER (PARTITION BY id ORDER BY execution_date DESC, processed_dttm DESC) = 1

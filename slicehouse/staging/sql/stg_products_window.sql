SELECT id, name, category, sub_category
FROM stg_products
WHERE processed_dttm >= TIMESTAMP '2022-04-30' AND processed_dttm < TIMESTAMP '2022-05-01'

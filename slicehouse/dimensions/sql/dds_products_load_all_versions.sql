WITH versions AS (
    SELECT DISTINCT id, execution_date FROM stg_products WHERE execution_date < DATE '2022-04-30'
), keys AS (
    SELECT id, row_number() OVER (ORDER BY min(execution_date), id) AS sk
    FROM versions
    GROUP BY id
), stored AS (
    SELECT id, sk FROM versions JOIN keys USING (id)
)
SELECT coalesce(
           stored.sk,
           (SELECT count(*) FROM keys)
               + row_number() OVER (PARTITION BY stored.sk IS NULL ORDER BY id, processed_dttm)
       ) AS sk,
       id, name, category, sub_category, CAST(last_update AS DATE) AS valid_from,
       CAST(NULL AS DATE) AS valid_to, execution_date
FROM stg_products LEFT JOIN stored USING (id)
WHERE execution_date = DATE '2022-04-30'

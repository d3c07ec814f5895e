WITH versions AS (
    SELECT *, CAST(last_update AS DATE) AS valid_from FROM stg_products
    QUALIFY row_number() OVER (PARTITION BY id, execution_date ORDER BY processed_dttm DESC) = 1
), states AS (
    SELECT unnest(if(execution_date < '2022-04-30', [1, 2, 3], [2])) AS publication,
           id, execution_date, name, category, sub_category, valid_from
    FROM versions WHERE execution_date <= '2022-04-30'
    UNION ALL
    SELECT 3, id, DATE '2022-04-30', name, category, sub_category, DATE '2022-04-30'
    FROM src_products WHERE CAST(last_update AS DATE) = '2022-04-30'
), dated AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY publication, id ORDER BY execution_date) - 1 AS valid_to,
           (name, category, sub_category, valid_from, valid_to) AS compared
    FROM states
), held AS (
    SELECT publication + 1 AS publication, id, execution_date, compared AS held
    FROM dated WHERE dated.publication < 3
)
SELECT publication,
       CASE WHEN held.held IS NULL THEN 'insert' WHEN compared IS NULL THEN 'delete' ELSE 'update' END AS action,
       id, execution_date, name, category, sub_category, valid_from, valid_to
FROM dated FULL JOIN held USING (publication, id, execution_date)
WHERE compared IS DISTINCT FROM held.held

WITH versions AS (
    SELECT * REPLACE (min(sk) OVER (PARTITION BY id) AS sk), count(*) OVER copies AS old_rows
    FROM dds_products
    WINDOW copies AS (PARTITION BY id, execution_date)
    QUALIFY row_number() OVER (copies ORDER BY processed_dttm DESC, valid_from DESC,
        name DESC NULLS LAST, category DESC NULLS LAST, sub_category DESC NULLS LAST) = 1
)
SELECT * REPLACE (lead(valid_from) OVER (PARTITION BY id ORDER BY execution_date) - 1 AS valid_to)
FROM versions

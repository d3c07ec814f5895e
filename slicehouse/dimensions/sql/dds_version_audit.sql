WITH versions AS (
    SELECT *, CAST(last_update AS DATE) AS valid_from
    FROM stg_products
    QUALIFY row_number() OVER (PARTITION BY id, execution_date ORDER BY processed_dttm DESC) = 1
), dimension AS (
    SELECT id, execution_date, valid_from,
           lead(valid_from) OVER (PARTITION BY id ORDER BY execution_date) - 1 AS valid_to
    FROM versions
), forward AS (
    SELECT * FROM dimension WHERE valid_to IS NULL OR valid_to >= valid_from
)
SELECT *, 'inverted' AS problem FROM dimension WHERE valid_to < valid_from
UNION ALL
SELECT *, 'overlapping'
FROM forward AS one
WHERE EXISTS (
    SELECT 1
    FROM forward AS other
    WHERE other.id = one.id
      AND other.execution_date <> one.execution_date
      AND (one.valid_to IS NULL OR other.valid_from <= one.valid_to)
      AND (other.valid_to IS NULL OR one.valid_from <= other.valid_to)
)

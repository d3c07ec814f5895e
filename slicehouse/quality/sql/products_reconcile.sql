WITH newest AS (
    SELECT *
    FROM stg_products
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY execution_date DESC, processed_dttm DESC) = 1
), compared AS (
    SELECT coalesce(source.id, newest.id) AS product_id, source.id IS NULL AS is_deleted,
           source.last_update, execution_date AS last_staged,
           concat_ws(
               ',',
               if(source.name IS DISTINCT FROM newest.name, 'name', NULL),
               if(source.category IS DISTINCT FROM newest.category, 'category', NULL),
               if(source.sub_category IS DISTINCT FROM newest.sub_category, 'sub_category', NULL)
           ) AS differences
    FROM src_products AS source FULL JOIN newest ON source.id = newest.id
)
SELECT product_id,
       CASE WHEN last_staged IS NULL THEN 'missing' WHEN is_deleted THEN 'deleted'
            WHEN differences <> '' THEN 'stale' ELSE 'match' END AS status,
       if(status = 'stale', differences, NULL) AS differing, last_update, last_staged
FROM compared

WITH RECURSIVE names AS (
    SELECT DISTINCT id, regexp_replace(lower(trim(name, ' ')), ' +', ' ', 'g') AS compared
    FROM stg_products
), links AS (
    SELECT DISTINCT one.id, other.id AS linked
    FROM names AS one JOIN names AS other USING (compared)
    WHERE compared <> ''
), reachable (id, reached) AS (
    SELECT id, id FROM names
    UNION
    SELECT reachable.id, linked FROM reachable JOIN links ON links.id = reached
)
SELECT id, min(reached) AS group_id, count(*) AS group_size FROM reachable GROUP BY id

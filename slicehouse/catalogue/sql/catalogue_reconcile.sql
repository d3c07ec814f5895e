WITH matched AS (
    SELECT record_no, regexp_extract(
        csv_text,
        '^' || repeat('("(?:[^"]|"")+"|[^",\r\n]+),', 3) || '(0|1|"0"|"1")$',
        ['name', 'category', 'sub_category', 'flag']
    ) AS raw
    FROM catalogue_records
), unquoted AS (
    SELECT record_no,
           [if(field[1] = '"', replace(field[2:-2], '""', '"'), nullif(field, ''))
            FOR field IN [raw.name, raw.category, raw.sub_category, raw.flag]] AS fields
    FROM matched
), entries AS (
    SELECT record_no,
           CASE fields[4] WHEN '0' THEN 'available' WHEN '1' THEN 'downloaded' ELSE 'rejected' END
               AS status,
           fields[1] AS name, fields[2] AS category, fields[3] AS sub_category
    FROM unquoted
), offered AS (
    SELECT *, regexp_replace(lower(trim(name, ' ')), ' +', ' ', 'g') AS compared FROM entries
), listed AS (
    SELECT id, regexp_replace(lower(trim(name, ' ')), ' +', ' ', 'g') AS compared FROM src_products
)
SELECT record_no, if(status = 'downloaded', 'lost', 'already_listed') AS problem, name,
       count(id) AS match_count, min(id) AS product_id
FROM offered LEFT JOIN listed USING (compared)
GROUP BY record_no, status, name
HAVING status = if(count(id) = 0, 'downloaded', 'available')

WITH matched AS (
    SELECT record_no, csv_text, regexp_extract(
        csv_text,
        '^' || repeat('("(?:[^"]|"")+"|[^",\r\n]+),', 3) || '(0|1|"0"|"1")$',
        ['name', 'category', 'sub_category', 'flag']
    ) AS raw
    FROM catalogue_records
), unquoted AS (
    SELECT record_no, csv_text,
           [if(field[1] = '"', replace(field[2:-2], '""', '"'), nullif(field, ''))
            FOR field IN [raw.name, raw.category, raw.sub_category, raw.flag]] AS fields
    FROM matched
)
SELECT record_no,
       CASE fields[4] WHEN '0' THEN 'available' WHEN '1' THEN 'downloaded' ELSE 'rejected' END AS status,
       fields[1] AS name, fields[2] AS category, fields[3] AS sub_category,
       if(status = 'rejected', csv_text, NULL) AS rejected_text
FROM unquoted

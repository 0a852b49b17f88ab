-- Reader of every uploaded file, chosen by the text after the last dot of its name.
SELECT file_id, file_name,
       CASE WHEN strpos(file_name, '.') > 0
             AND lower(regexp_extract(file_name, '\.([^.]*)$', 1)) IN ('csv', 'xlsx', 'xlsm') THEN 'tabular'
            WHEN strpos(file_name, '.') > 0
             AND lower(regexp_extract(file_name, '\.([^.]*)$', 1)) = 'xml' THEN 'xml' END AS reader,
       CASE WHEN strpos(file_name, '.') > 0
             AND lower(regexp_extract(file_name, '\.([^.]*)$', 1)) IN ('csv', 'xlsx', 'xlsm', 'xml')
            THEN true ELSE false END AS accepted,
       CASE WHEN strpos(file_name, '.') > 0
             AND lower(regexp_extract(file_name, '\.([^.]*)$', 1)) IN ('csv', 'xlsx', 'xlsm', 'xml')
            THEN NULL ELSE 'unsupported file type' END AS reason
FROM export_files

-- One row per cell of each distinct row of an accepted tabular file, missing-value tokens as null.
WITH tab AS (
  SELECT file_id, header FROM export_files
  WHERE strpos(file_name, '.') > 0
    AND lower(regexp_extract(file_name, '\.([^.]*)$', 1)) IN ('csv', 'xlsx', 'xlsm')
), r AS (
  SELECT DISTINCT ON (row_id) row_id, file_id, row_no, cells FROM export_rows
)
SELECT r.file_id, r.row_no, CAST(i - 1 AS INTEGER) AS pos,
       CASE WHEN i <= len(tab.header) THEN tab.header[i] END AS header,
       CASE WHEN r.cells[i] = '' OR r.cells[i] IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '#N/A', 'None')
            THEN NULL ELSE r.cells[i] END AS value
FROM r JOIN tab USING (file_id), generate_series(1, len(r.cells)) AS g(i)

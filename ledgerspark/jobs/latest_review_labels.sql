-- Reviewed tabular ledger lines with the verdict of their latest review that has one.
WITH tab AS (
  SELECT file_id FROM export_files
  WHERE strpos(file_name, '.') > 0
    AND lower(regexp_extract(file_name, '\.([^.]*)$', 1)) IN ('csv', 'xlsx', 'xlsm')
), r AS (
  SELECT DISTINCT ON (row_id) row_id, file_id, row_no FROM export_rows
), counted AS (
  SELECT row_id, count(*) AS n_reviews FROM line_reviews GROUP BY row_id
), latest AS (
  SELECT row_id, verdict,
         row_number() OVER (PARTITION BY row_id ORDER BY reviewed_at DESC, review_id DESC) AS k
  FROM line_reviews WHERE verdict IS NOT NULL
)
SELECT r.row_id, r.file_id, r.row_no, latest.verdict, counted.n_reviews
FROM r JOIN tab USING (file_id)
JOIN latest ON latest.row_id = r.row_id AND latest.k = 1
JOIN counted ON counted.row_id = r.row_id

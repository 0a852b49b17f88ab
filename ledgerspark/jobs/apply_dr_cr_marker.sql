-- Debit, credit and signed amount after the Dr/Cr marker.
WITH tab AS (
  SELECT file_id, file_name,
         list_transform(header, lambda h: regexp_replace(lower(trim(h, ' ' || chr(9) || chr(10) || chr(13))), '\s+', ' ', 'g')) AS k
  FROM export_files
  WHERE strpos(file_name, '.') > 0
    AND lower(regexp_extract(file_name, '\.([^.]*)$', 1)) IN ('csv', 'xlsx', 'xlsm')
), layout_at AS (
  SELECT file_id, file_name,
    coalesce(list_position(list_transform(k, lambda x: x IN ('date', 'voucher date', 'voucherdate')), true), 0) AS i_date,
    coalesce(list_position(list_transform(k, lambda x: x IN ('voucher type', 'vch type', 'type')), true), 0) AS i_type,
    coalesce(list_position(list_transform(k, lambda x: x IN ('voucher no', 'voucher number', 'vch no')), true), 0) AS i_no,
    coalesce(list_position(list_transform(k, lambda x: x IN ('ledger', 'ledger name', 'particulars', 'account')), true), 0) AS i_ledger,
    coalesce(list_position(list_transform(k, lambda x: x IN ('party', 'party name', 'party ledger / particulars')), true), 0) AS i_party,
    coalesce(list_position(list_transform(k, lambda x: x IN ('narration')), true), 0) AS i_narration,
    coalesce(list_position(list_transform(k, lambda x: x IN ('amount')), true), 0) AS i_amount,
    coalesce(list_position(list_transform(k, lambda x: x IN ('debit', 'dr')), true), 0) AS i_debit,
    coalesce(list_position(list_transform(k, lambda x: x IN ('credit', 'cr')), true), 0) AS i_credit,
    coalesce(list_position(list_transform(k, lambda x: x IN ('dr/cr')), true), 0) AS i_drcr
  FROM tab
), r AS (
  SELECT DISTINCT ON (row_id) row_id, file_id, row_no, cells FROM export_rows
), cell AS (
  SELECT r.file_id, r.row_no, layout_at.file_name,
    list_transform([i_date, i_type, i_no, i_ledger, i_party, i_narration, i_amount, i_debit, i_credit, i_drcr],
      lambda i: CASE WHEN i > 0 AND i <= len(r.cells)
                 AND NOT (r.cells[i] = '' OR r.cells[i] IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '#N/A', 'None'))
                THEN r.cells[i] END) AS v
  FROM r JOIN layout_at USING (file_id)
), layout AS (
  SELECT file_id, row_no, v[1] AS date_text, v[2] AS voucher_type, v[3] AS voucher_no, v[4] AS ledger,
         v[5] AS party, v[6] AS narration, v[7] AS amount_text, v[8] AS debit_text, v[9] AS credit_text,
         v[10] AS dr_cr, file_name AS source_file
  FROM cell
), coerced AS (
  SELECT file_id, row_no, dr_cr,
         CASE WHEN regexp_matches(trim(amount_text, ' ' || chr(9) || chr(10) || chr(13)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              AND abs(TRY_CAST(trim(amount_text, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) < 1e16
         THEN CAST(round(CASE WHEN regexp_matches(amount_text, '[eE]') THEN CAST(TRY_CAST(trim(amount_text, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) AS DECIMAL(38,10))
                              ELSE TRY_CAST(trim(amount_text, ' ' || chr(9) || chr(10) || chr(13)) AS DECIMAL(38,10)) END, 2) AS DECIMAL(18,2))
         ELSE CAST(0 AS DECIMAL(18,2)) END AS amount,
         CASE WHEN regexp_matches(trim(debit_text, ' ' || chr(9) || chr(10) || chr(13)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              AND abs(TRY_CAST(trim(debit_text, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) < 1e16
         THEN CAST(round(CASE WHEN regexp_matches(debit_text, '[eE]') THEN CAST(TRY_CAST(trim(debit_text, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) AS DECIMAL(38,10))
                              ELSE TRY_CAST(trim(debit_text, ' ' || chr(9) || chr(10) || chr(13)) AS DECIMAL(38,10)) END, 2) AS DECIMAL(18,2))
         ELSE CAST(0 AS DECIMAL(18,2)) END AS debit,
         CASE WHEN regexp_matches(trim(credit_text, ' ' || chr(9) || chr(10) || chr(13)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              AND abs(TRY_CAST(trim(credit_text, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) < 1e16
         THEN CAST(round(CASE WHEN regexp_matches(credit_text, '[eE]') THEN CAST(TRY_CAST(trim(credit_text, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) AS DECIMAL(38,10))
                              ELSE TRY_CAST(trim(credit_text, ' ' || chr(9) || chr(10) || chr(13)) AS DECIMAL(38,10)) END, 2) AS DECIMAL(18,2))
         ELSE CAST(0 AS DECIMAL(18,2)) END AS credit
  FROM layout
), marked AS (
  SELECT file_id, row_no,
         CASE WHEN lower(trim(dr_cr, ' ' || chr(9) || chr(10) || chr(13))) = 'dr' THEN amount
              WHEN lower(trim(dr_cr, ' ' || chr(9) || chr(10) || chr(13))) = 'cr' THEN CAST(0 AS DECIMAL(18,2)) ELSE debit END AS debit,
         CASE WHEN lower(trim(dr_cr, ' ' || chr(9) || chr(10) || chr(13))) = 'cr' THEN amount
              WHEN lower(trim(dr_cr, ' ' || chr(9) || chr(10) || chr(13))) = 'dr' THEN CAST(0 AS DECIMAL(18,2)) ELSE credit END AS credit,
         CAST(CASE WHEN lower(trim(dr_cr, ' ' || chr(9) || chr(10) || chr(13))) = 'dr' THEN abs(amount)
              WHEN lower(trim(dr_cr, ' ' || chr(9) || chr(10) || chr(13))) = 'cr' THEN -abs(amount) ELSE amount END AS DECIMAL(18,2)) AS amount
  FROM coerced
)
SELECT file_id, row_no, debit, credit, amount FROM marked

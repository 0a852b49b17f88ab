"""Sources: export tables, file classification, tabular cells, voucher XML, workbooks."""

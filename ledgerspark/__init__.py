"""ledgerspark: accounting-export analytics on Apache Spark.

Uploaded day books, registers and voucher XML are standardized into one ledger
table (or one register table), from which registers, summaries, tax totals,
audit flags and data-quality reports are derived as Spark DataFrames.
"""

__version__ = "0.1.0"

"""Loading of the upload-service tables from a folder of Parquet files.

``<folder>/<table>.parquet`` holds each table: ``export_files``,
``export_rows``, ``voucher_xml``, ``xml_requests``, ``report_requests`` and
``line_reviews``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


@dataclass
class ExportTables:
    """Lazy handles on the upload-service tables of one folder.

    ``frames`` may supply some tables directly (for example those read from a
    folder of uploaded files by :func:`ledgerspark.sources.uploads.read_upload_folder`);
    the others are read from ``<folder>/<table>.parquet``.
    """

    spark: SparkSession
    folder: str
    frames: dict[str, DataFrame] | None = None

    own_files: Callable[[DataFrame], DataFrame] | None = None

    def table(self, name: str) -> DataFrame:
        found = self.frames.get(name) if self.frames else None
        if found is None:
            found = self.spark.read.parquet(table_path(self.folder, name))
        return self.only_own(found)

    def only_own(self, df: DataFrame) -> DataFrame:
        """Of a table with a file_id, the rows of the files that these tables are narrowed to."""
        return self.own_files(df) if self.own_files and "file_id" in df.columns else df

    def narrowed(self, own_files: Callable[[DataFrame], DataFrame]) -> ExportTables:
        """The same tables with only those uploaded files that ``own_files`` keeps of a table with a file_id."""
        return ExportTables(self.spark, self.folder, self.frames, own_files)

    @property
    def files(self) -> DataFrame:
        return self.table("export_files")

    @property
    def rows(self) -> DataFrame:
        return self.table("export_rows")

    @property
    def vouchers(self) -> DataFrame:
        return self.table("voucher_xml")

    @property
    def xml_requests(self) -> DataFrame:
        return self.table("xml_requests")

    @property
    def report_requests(self) -> DataFrame:
        return self.table("report_requests")

    @property
    def line_reviews(self) -> DataFrame:
        return self.table("line_reviews")

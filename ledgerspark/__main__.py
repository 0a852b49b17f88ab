"""Command line: run one job over a folder of export tables.

    python -m ledgerspark <job> <tables_dir> [--out DIR] [--show N] [--cores N]

Jobs are the functions of ``ledgerspark.jobs.ledger``, ``.register``, ``.uploads``,
``.xml`` and ``.streams`` taking ``(spark, tables_dir)``. The result is written as
Parquet to ``--out`` when given, and its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgerspark.jobs import ledger, register, streams, uploads, xml
from ledgerspark.session import local_session

MODULES = (ledger, register, uploads, xml, streams)


def jobs() -> dict[str, object]:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "tables_dir"] and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="ledgerspark", description="Run a ledgerspark job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--cores", type=int, default=8, help="local cores when no cluster session exists")
    args = parser.parse_args(argv)
    spark = local_session(args.cores)
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
        result = spark.read.parquet(args.out)
    result.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one ledgerwatch job and write its result.

    python -m ledgerwatch JOB FOLDER [--output PATH] [--format parquet] [--show N]
    spark-submit --py-files ledgerwatch.zip ledgerwatch/__main__.py JOB FOLDER ...

JOB is any job of ``ledgerwatch.plans`` (batch, streams, lake or checked_load), FOLDER the
folder holding the tables. With ``--output`` the result is written there
(overwriting); otherwise ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.plans import batch, checked_load, lake, streams


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public plan functions of (spark, folder, ...) that return a DataFrame."""
    found = {}
    for module in (batch, streams, lake, checked_load):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            returns_frame = signature.return_annotation in ("DataFrame", DataFrame)
            if list(signature.parameters)[:2] == ["spark", "folder"] and returns_frame:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="ledgerwatch", description="Run one transaction-monitoring job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("folder", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here, replacing what is there")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"ledgerwatch-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.folder)
    if args.output:
        result.write.mode("overwrite").format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

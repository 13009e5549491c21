"""Start the whole monitoring job and keep watch over its queries.

    python -m ledgerwatch.streaming --lake s3a://lake/transactions \\
        --checkpoints s3a://lake/_checkpoints/transactions \\
        --source format=kafka servers=broker:9092 topic=bank_transactions \\
        --operational format=jdbc url=jdbc:postgresql://db/banking dbtable=transaction_analytics \\
        --warehouse format=bigquery table=analytics.transaction_analytics \\
        --trigger "30 seconds"

Connections are given as ``key=value``: ``format`` and ``path``, and whatever
options the format takes. The command prints the running queries and goes on
until one of them ends; it then stops the others and fails with the error of the
one that failed. Started again on the same checkpoints, it goes on where it
stopped. With ``--trigger availableNow`` it ends once all records are processed.
"""

from __future__ import annotations

import argparse
import logging
import sys
from dataclasses import fields

from pyspark.sql import SparkSession

from ledgerwatch.sinks.endpoint import Endpoint
from ledgerwatch.sources.topic import TopicSource
from ledgerwatch.streaming.job import TransactionStreamJob


def _pairs(values: list[str]) -> dict[str, str]:
    pairs = dict(v.partition("=")[::2] for v in values)
    if "" in pairs or "" in pairs.values():
        raise SystemExit(f"expected key=value, got {' '.join(values)}")
    return pairs


def source(values: list[str]) -> TopicSource:
    """A topic source; keys that it has no field for become options of its format."""
    pairs = _pairs(values)
    own = {f.name: pairs.pop(f.name) for f in fields(TopicSource) if f.name in pairs}
    numbers = {k: int(own[k]) for k in ("max_per_trigger", "min_partitions") if k in own}
    return TopicSource(**own | numbers | {"options": pairs})


def endpoint(values: list[str] | None) -> Endpoint | None:
    if values is None:
        return None
    pairs = _pairs(values)
    return Endpoint(pairs.pop("format", "parquet"), pairs.pop("path", None), pairs)


def job_from(argv: list[str] | None = None) -> TransactionStreamJob:
    """The job that command-line arguments describe."""
    parser = argparse.ArgumentParser(prog="ledgerwatch.streaming", description="Run the transaction monitoring job.")
    parser.add_argument("--source", nargs="+", required=True, metavar="KEY=VALUE", help="where topic records come from")
    parser.add_argument("--lake", required=True, help="folder of the raw, invalid and processed zones")
    parser.add_argument("--checkpoints", required=True, help="folder of the queries' checkpoints")
    parser.add_argument("--operational", nargs="+", metavar="KEY=VALUE", help="operational database")
    parser.add_argument("--warehouse", nargs="+", metavar="KEY=VALUE", help="warehouse")
    parser.add_argument("--rules", default="standard", help="rule set that scores transactions")
    parser.add_argument("--trigger", default="30 seconds", help="interval between batches, or availableNow")
    args = parser.parse_args(argv)
    return TransactionStreamJob(
        source(args.source), args.lake, args.checkpoints, endpoint(args.operational), endpoint(args.warehouse), args.rules, args.trigger
    )


def main(argv: list[str] | None = None) -> int:
    job = job_from(argv)
    logging.basicConfig(level=logging.INFO, format="%(message)s")
    logging.getLogger("py4j").setLevel(logging.WARNING)
    job.run(SparkSession.builder.appName("ledgerwatch-streaming").getOrCreate())
    return 0


if __name__ == "__main__":
    sys.exit(main())

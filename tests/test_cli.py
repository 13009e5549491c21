"""The command-line runner writes a job's result."""

from ledgerwatch.__main__ import jobs, main
from ledgerwatch.sinks.endpoint import Endpoint


def test_jobs_cover_batch_stream_and_lake_plans():
    names = set(jobs())
    assert {"fraud_trends", "transaction_stream_job", "raw_zone_compaction"} <= names
    assert "run_full_job" not in names


def test_main_writes_the_result(spark, data_dir, scratch):
    out = f"{scratch}/fraud_trends"
    assert main(["fraud_trends", f"{data_dir}/sf0.001", "--output", out]) == 0
    assert spark.read.parquet(out).count() == 30


def test_operational_endpoint_declares_the_id_type():
    endpoint = Endpoint.operational_table("jdbc:postgresql://db/banking", "transaction_analytics", user="u")
    assert endpoint.format == "jdbc"
    assert endpoint.options["createTableColumnTypes"] == "transaction_id VARCHAR(50)"
    assert endpoint.options["dbtable"] == "transaction_analytics"

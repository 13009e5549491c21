"""Linked dashboard tables: shared entries, labels and references."""

import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators import transactions as tx
from ledgerwatch.operators.analytics import AnalyticsTables
from helpers import body, records


def test_spellings_share_an_entry(spark, scratch):
    spellings = ["Café Nord", "café  nord", " CAFE\u0301 NORD\u3000", "café nord", "café nord", "Cafe Nord", "", None]
    rows = records(spark, [body(merchant=m or "m", location=m, channel=None) for m in spellings])
    tables = AnalyticsTables(scratch)
    tables.build(tx.scored(tx.decode(rows)))
    got = [r.location for r in tables.resolved(spark).orderBy("msg_id").collect()]
    assert got == ["café nord"] * 5 + ["Cafe Nord", "", None]
    entry = tables.names(spark, "location").where(F.col("label") == "café nord").first()
    assert (entry.spellings, entry.txn_count) == (4, 5)
    assert tables.names(spark, "channel").count() == 0


def test_a_missing_entry_is_reported(spark, scratch):
    tables = AnalyticsTables(scratch)
    tables.build(tx.scored(tx.decode(records(spark, [body(), body(merchant="other")]))))
    lost = tables.names(spark, "merchant").where("label != 'other'").withColumn("kind", F.lit("merchant"))
    for kind in ("channel", "location"):
        lost = lost.union(tables.names(spark, kind).withColumn("kind", F.lit(kind)))
    lost.write.partitionBy("kind").parquet(f"{scratch}/fewer/names")
    tables.facts(spark).write.partitionBy("event_date").parquet(f"{scratch}/fewer/facts")
    with pytest.raises(ValueError, match="merchant"):
        AnalyticsTables(f"{scratch}/fewer").check(spark)

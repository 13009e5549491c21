"""ledgerwatch: transaction monitoring on Apache Spark.

Payment events arrive on a message topic as JSON bodies. ledgerwatch decodes
them, quarantines records that fail validation, scores the rest with
amount-tier rule sets, and delivers the results to a Parquet lake, an
operational table and a warehouse. The same DataFrame operators serve batch
tables and Structured Streaming queries, and a set of reports covers volume,
merchants, regions, accounts, fraud alerts, investigation cases and data
quality.

Layout:

- ``functions``: Column expressions (decoding, event time, validation, rules).
- ``sources``: table and topic readers.
- ``operators``: DataFrame -> DataFrame building blocks and reports.
- ``sinks``: endpoints, batch-keyed exactly-once writes, lake zones.
- ``streaming``: the streaming job, fan-out and stateful stream reports.
- ``plans``: ready-to-run jobs that take ``(spark, folder)``.
"""

from ledgerwatch.functions.rules import HIGH_VALUE, RULE_SETS, STANDARD, RuleSet

__all__ = ["HIGH_VALUE", "RULE_SETS", "STANDARD", "RuleSet"]

"""Write targets described by a format and options.

An endpoint is where rows land: a JDBC table (the operational database), a
warehouse connector, or a Parquet folder (the lake, or a local stand-in for
either). Production and test targets share one code path; only the format
and options differ. Writes run on the executors, never through the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


# Declared type of the operational table's id column.
OPERATIONAL_ID_TYPE = "transaction_id VARCHAR(50)"

# How Spark names a folder or table that is missing or still without files.
NOT_CREATED = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA", "TABLE_OR_VIEW_NOT_FOUND")
# How databases word the error for a missing table.
NO_SUCH_TABLE = ("does not exist", "doesn't exist", "invalid object name")


@dataclass(frozen=True)
class Endpoint:
    format: str = "parquet"
    path: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    partition_by: Sequence[str] = ()

    @staticmethod
    def jdbc(url: str, table: str, **options: str) -> "Endpoint":
        return Endpoint("jdbc", None, {"url": url, "dbtable": table, **options})

    @staticmethod
    def operational_table(url: str, table: str, **options: str) -> "Endpoint":
        """The operational database table. When the writer creates it, the id
        column is declared VARCHAR(50); the other typed columns (BIGINT,
        DECIMAL(12,2), INTEGER, BOOLEAN, TIMESTAMP) follow from the DataFrame."""
        return Endpoint.jdbc(url, table, createTableColumnTypes=OPERATIONAL_ID_TYPE, **options)

    @staticmethod
    def files(path: str, format: str = "parquet", partition_by: Sequence[str] = ()) -> "Endpoint":
        return Endpoint(format, path, {}, tuple(partition_by))

    def append(self, df: DataFrame) -> None:
        """Append rows; a missing table or folder is created."""
        writer = df.write.format(self.format).options(**self.options).mode("append")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        if self.path is None:
            writer.save()
        else:
            writer.save(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format(self.format).options(**self.options)
        return reader.load() if self.path is None else reader.load(self.path)

    def read_if_exists(self, spark: SparkSession) -> DataFrame | None:
        """The target's rows, or None where it has not been created. Any other
        failure to read it is raised."""
        try:
            return self.read(spark)
        except Exception as err:
            condition = err.getCondition() if isinstance(err, AnalysisException) else None
            if condition in NOT_CREATED or any(words in str(err).lower() for words in NO_SUCH_TABLE):
                return None
            raise

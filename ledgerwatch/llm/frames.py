"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.session import checkpoint_root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and go on from there."""
    context = df.sparkSession.sparkContext
    root = checkpoint_root(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return df.checkpoint()


def whole_text(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """True for rows whose id, as text, hashes into ``fold`` of ``folds``."""
    hashed = F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary"))
    return hashed % folds == fold

"""From raw documents to token ids, in stages that are each written and read again.

``run(spark, folder)`` starts from the ``documents`` table in ``folder``. Every
stage but the last returns the columns that it was given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm import bpe, decontaminate, exact_duplicates, jobs, language, near_duplicates
from ledgerwatch.llm.frames import in_fold
from ledgerwatch.session import work_dir

ROW = "row of the corpus"
TEXT = "digest of the text"


def _with_row(docs: DataFrame) -> DataFrame:
    """Tell rows apart that repeat an id with another text."""
    return docs.withColumn(ROW, F.struct("doc_id", F.xxhash64("text").alias("text")))


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``kept`` names, each once."""
    named = docs.join(kept.select(F.col(ROW)), ROW, "left_semi")
    return named.dropDuplicates([ROW]).drop(ROW)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are in none of the languages that the corpus is labelled with."""
    models = language.train_language_models(docs.where(~in_fold("doc_id", 4, 2)))
    return docs.where(~language.is_rejected(models, F.col("text")))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of several equal texts."""
    rows = _with_row(docs)
    return _only(rows, exact_duplicates.exact_duplicates(rows, id_column=ROW).where("kept"))


def dissimilar_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    rows = _with_row(docs)
    return _only(rows, near_duplicates.near_duplicates(rows, id_column=ROW).where("kept"))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    rows = docs.withColumn(TEXT, F.xxhash64("text"))
    found = decontaminate.contaminated(rows, jobs.table(spark, folder, "benchmark"), id_column=TEXT)
    return rows.join(found.select(TEXT).distinct(), TEXT, "left_anti").select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, packed as unsigned 32-bit integers, with a digest of the bytes that they decode to."""
    ranks = jobs.vocabulary_file("byte_bpe_multi_50k.tiktoken")
    decoded = bpe.encode_texts(docs, ranks, decoded=True)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("known_language", known_language),
    ("distinct_texts", distinct_texts),
    ("dissimilar_texts", dissimilar_texts),
    ("without_benchmark", without_benchmark),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs, out = jobs.table(spark, folder, "documents"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs

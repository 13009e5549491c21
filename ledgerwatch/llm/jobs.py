"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame.

The folder holds ``documents``, ``labels``, ``benchmark``, ``pages`` and
``embeddings`` as Parquet. Vocabulary files are read from the folder in the environment variable
TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import boilerplate, bpe, clusters, decontaminate, exact_duplicates, infilling, language, near_duplicates, packing, quality, token_counts, toxicity
from .frames import in_fold

POSITIVE_FROM = 0.3
TOKEN_LIMIT = 4096


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _judged(scores: DataFrame, folds: int, fold: int) -> DataFrame:
    return scores.select("doc_id", in_fold("doc_id", folds, fold).alias("held_out"), "score", (F.col("score") >= POSITIVE_FROM).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of each item found in them."""
    return decontaminate.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    return _judged(quality.text_quality(docs, labels, ~in_fold("doc_id", 5, 0)), 5, 0)


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the three quarters that are not held out."""
    docs = table(spark, folder, "documents")
    models = language.train_language_models(docs.where(~in_fold("doc_id", 4, 2)))
    found = language.identify_languages(docs, models)
    return found.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "lang_pred", "score", "rejected")


def page_text_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Text of every page without the lines that its host repeats."""
    return boilerplate.drop_boilerplate(table(spark, folder, "pages"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near copies and its number of similar documents."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from confirmed toxic and unlabelled ones that are not held out."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = toxicity.fit_toxicity(docs, labels, ~in_fold("doc_id", 4, 2))
    return _judged(toxicity.score_toxicity(docs, model), 4, 2)


def encoded_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ranks = vocabulary or vocabulary_file("byte_bpe_multi_50k.tiktoken")
    return token_digests(bpe.encode_texts(table(spark, folder, "documents"), ranks, decoded=True))


def token_digests(decoded: DataFrame) -> DataFrame:
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_token_counts(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4096."""
    counts = token_counts.count_tokens(table(spark, folder, "documents"), model or vocabulary_file("piece_bpe_32k.model"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stands for its text."""
    return exact_duplicates.exact_duplicates(table(spark, folder, "documents"))


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Form and digest of every document's fill-in-the-middle text, and of the text rebuilt from it."""
    changed = infilling.fill_in_middle(table(spark, folder, "documents"))
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(infilling.restored(), 256).alias("restored_sha256")]
    return changed.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, with its distance from the centroid."""
    return clusters.cluster_vectors(table(spark, folder, "embeddings"))


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Place of every piece of a document in training sequences of 4096 tokens."""
    pieces = packing.token_pieces(table(spark, folder, "documents"), tokenizer or vocabulary_file("word_bpe_49k.json"))
    sized = pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(sized)

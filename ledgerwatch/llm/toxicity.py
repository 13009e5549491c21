"""Toxicity from confirmed toxic texts and unlabelled ones.

Nobody has to confirm that texts are harmless: the classifier learns from
positive and unlabelled examples with a risk that is corrected for the share of
toxic texts among the unlabelled. Where the corrected risk of the harmless part
goes below zero, which only overfitting can cause, the step is taken back.

Words that are clearly more or less frequent in toxic texts are found by
counting; the classifier sees which of them a text has.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import cut_lineage, whole_text

#: Most confirmed and most unlabelled texts that a classifier is fitted on.
TOXIC_ROWS = 10_000
UNLABELLED_ROWS = 20_000
VOCABULARY = 2_000
_WORD = re.compile(r"[^\W_]+")


def distinct_words(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


class ToxicityModel:
    """Logistic model over the presence of words, fitted with the non-negative risk."""

    def __init__(self, vocabulary: list[str], toxic: list[list[int]], unlabelled: list[list[int]], prior: float, steps: int = 1_500, rate: float = 0.02, penalty: float = 2e-4) -> None:
        self.prior = prior = float(np.clip(prior, 1e-3, 0.999))
        self.weights = np.zeros(len(vocabulary) + 1)
        self.weights[-1] = np.log(prior / (1 - prior))
        self.place = {word: i for i, word in enumerate(vocabulary)}
        if not toxic or not unlabelled or not vocabulary:
            return
        rows = [self._sparse(x) for x in (toxic, unlabelled)]
        slope, square = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for step in range(1, steps + 1):
            chance = [1 / (1 + np.exp(-self._total(*r, n))) for r, n in zip(rows, (len(toxic), len(unlabelled)))]
            cost = [-np.log1p(-np.minimum(c, 1 - 1e-12)).mean() for c in chance]
            # risk of calling texts harmless: of the unlabelled, without the toxic among them
            harmless = cost[1] - prior * cost[0]
            down = self._slope(*rows[1], chance[1] / len(unlabelled)) - prior * self._slope(*rows[0], chance[0] / len(toxic))
            if harmless >= 0:
                gradient = prior * self._slope(*rows[0], (chance[0] - 1) / len(toxic)) + down
            else:
                gradient = -down
            gradient[:-1] += penalty * self.weights[:-1]
            slope, square = 0.9 * slope + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
            self.weights -= rate * (slope / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)

    @staticmethod
    def _sparse(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.array([i for r in rows for i in r], np.int64)

    def _total(self, row: np.ndarray, word: np.ndarray, n: int) -> np.ndarray:
        return np.bincount(row, self.weights[word], minlength=n) + self.weights[-1]

    def _slope(self, row: np.ndarray, word: np.ndarray, by_row: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(word, by_row[row], minlength=len(self.weights) - 1), by_row.sum())

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic."""
        found = distinct_words(text) & self.place.keys()
        total = sum(self.weights[self.place[w]] for w in found) + self.weights[-1]
        return float(1 / (1 + np.exp(-total)))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, fitting: Column, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
    toxic_rows: int = TOXIC_ROWS, unlabelled_rows: int = UNLABELLED_ROWS, vocabulary: int = VOCABULARY,
) -> ToxicityModel:
    """Fit on confirmed toxic texts and on a sample of all texts, both where ``fitting`` (a Column over the id) is true.

    Labels of harmless texts serve only to estimate the share of toxic ones.
    """
    known = labels.where(fitting).select(F.col(id_column).alias("doc"), F.col(label_column).cast("int").alias("label")).where("label is not null")
    positive, prior = known.agg(F.sum("label"), F.avg("label")).first()
    part = F.pmod(F.xxhash64("doc"), F.lit(1_000_000))
    toxic = known.where("label = 1").where(part < min(1.0, toxic_rows / max(1, positive or 0)) * 1_000_000).select("doc").distinct()
    texts = docs.where(fitting).select(F.col(id_column).alias("doc"), whole_text(text_column).alias("text"))
    share = min(1.0, unlabelled_rows / max(1, texts.count()))
    marked = texts.join(F.broadcast(toxic.withColumn("toxic", F.lit(True))), "doc", "left")
    marked = marked.select(F.col("toxic").isNotNull().alias("toxic"), (part < share * 1_000_000).alias("drawn"), "text").where("toxic or drawn")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pa.array([list(distinct_words(t.as_py())) for t in batch["text"]], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch["toxic"], batch["drawn"], words], ["toxic", "drawn", "words"])

    split_texts = cut_lineage(marked.mapInArrow(split, "toxic boolean, drawn boolean, words array<string>"))
    sizes = split_texts.agg(F.count_if("toxic"), F.count_if("drawn")).first()
    counts = split_texts.select("toxic", "drawn", F.explode("words").alias("word")).groupBy("word").agg(F.count_if("toxic").alias("p"), F.count_if("drawn").alias("u"))
    p, u = F.col("p") / max(1, sizes[0]), F.col("u") / max(1, sizes[1])
    both = (F.col("p") + F.col("u")) / max(1, sum(sizes))
    distance = F.abs(p - u) / F.sqrt(both * (1.0001 - both) * (1 / max(1, sizes[0]) + 1 / max(1, sizes[1])))
    chosen = counts.where("p + u >= 4").withColumn("distance", distance).where("distance > 3").orderBy(F.desc("distance"), "word").limit(vocabulary)
    words = [r.word for r in chosen.collect()]
    place = F.broadcast(docs.sparkSession.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, place int"))
    rows = split_texts.withColumn("row", F.monotonically_increasing_id())
    found = rows.select("row", F.explode("words").alias("word")).join(place, "word").groupBy("row").agg(F.collect_list("place").alias("places"))
    table = rows.select("row", "toxic", "drawn").join(found, "row", "left").select("toxic", "drawn", F.coalesce("places", F.array().cast("array<int>")).alias("places")).toArrow().to_pylist()
    return ToxicityModel(words, [r["places"] for r in table if r["toxic"]], [r["places"] for r in table if r["drawn"]], prior or 0.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score) of every text: the probability that it is toxic.

    Null and empty texts get the score of a text without telling words. Repeated
    rows get equal scores. Other columns of ``docs`` are not read.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([sent.value.score(t.as_py()) for t in batch["text"]], pa.float64())
            yield pa.RecordBatch.from_arrays([batch["doc"], scores], ["doc", "score"])

    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"doc {id_type}, score double").withColumnRenamed("doc", id_column)

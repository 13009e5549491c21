"""Text quality from a generalised additive model with pairwise interactions.

A text is described by a few numbers about its characters, words and lines.
Shallow trees, boosted in turn for one feature after the other, add up to a
lookup table for each feature, then for the pairs of features that explain most
of what is left. A score is the sum of a text's table entries, so the share of
each feature can be read off the tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import cut_lineage, whole_text

#: Most labelled rows that a model is fitted on.
FIT_ROWS = 50_000
BINS = 32
FEATURES = (
    "log_words", "word_length", "upper", "digits", "sentence_marks", "symbols", "non_ascii", "log_lines",
    "line_words", "repeated_lines", "distinct_words", "repeated_words", "common_character", "long_words", "single_letters",
)


def _byte_classes() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for code, group in ((1, range(65, 91)), (2, range(97, 123)), (3, range(48, 58)), (4, b".,;:'\"?()-"), (6, range(128, 256)), (7, b" \t\n\r\f\v")):
        table[list(group)] = code
    rest = [c for c in range(33, 127) if not table[c]]
    table[rest] = 5
    return table


_CLASSES = _byte_classes()


def describe(text: str) -> list[float]:
    """The features of one text, in the order of FEATURES."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    codes = np.bincount(data, minlength=256)
    kinds = np.bincount(_CLASSES, codes, minlength=8)
    words = text.split()
    distinct = set(words)
    lines = [x for x in text.split("\n") if x.strip()]
    size, n = max(1.0, len(data) - kinds[7]), max(1, len(words))
    letters = max(1.0, kinds[1] + kinds[2])
    repeated = sum(map(len, lines)) - sum(map(len, set(lines)))
    codes[32] = 0
    return [
        np.log1p(len(words)), size / n, kinds[1] / letters, kinds[3] / size, kinds[4] / size, kinds[5] / size, kinds[6] / size,
        np.log1p(len(lines)), np.log1p(len(words) / max(1, len(lines))), repeated / max(1, len(text)),
        len(distinct) / n, (len(words) - len(distinct)) / n**0.9, codes.max() / size,
        sum(map(len, distinct)) / max(1, len(distinct)), len([w for w in distinct if len(w) == 1]) / max(1, len(distinct)),
    ]


def text_features(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, features) of every text; null counts as empty."""
    id_type = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([describe(t.as_py()) for t in batch["text"]], pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([batch["doc"], found], ["doc", "features"])

    rows = docs.select(F.col(id_column).alias("doc"), whole_text(text_column).alias("text"))
    return rows.mapInArrow(run, f"doc {id_type}, features array<float>")


class AdditiveModel:
    """Lookup tables for features and for pairs of them, fitted by boosting."""

    def __init__(self, values: np.ndarray, labels: np.ndarray, rounds: int = 300, rate: float = 0.05, pairs: int = 6, least: int = 10) -> None:
        labels = labels.astype(np.float64)
        share = (labels.sum() + 1) / (len(labels) + 2)
        self.intercept = float(np.log(share / (1 - share)))
        inner = np.linspace(0, 1, BINS + 1)[1:-1]
        self.edges = [np.unique(np.quantile(column, inner)) if len(values) else np.empty(0) for column in values.T]
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        self.pairs: list[tuple[int, int]] = []
        self.pair_tables: list[np.ndarray] = []
        if len(np.unique(labels)) < 2:
            return
        bins = self.bins(values)
        total = np.full(len(labels), self.intercept)
        self._boost(total, labels, [(b, t) for b, t in zip(bins, self.tables)], rounds, rate, least)

        def gain(pair: tuple[int, int]) -> float:
            a, b = pair
            cells = self._cells(bins, pair)
            probability = 1 / (1 + np.exp(-total))
            return self._split(cells, labels - probability, probability * (1 - probability), (len(self.tables[a]), len(self.tables[b])), least)[1]

        self.pairs = sorted(combinations(range(len(self.tables)), 2), key=gain, reverse=True)[:pairs]
        self.pair_tables = [np.zeros((len(self.tables[a]), len(self.tables[b]))) for a, b in self.pairs]
        self._boost(total, labels, [(self._cells(bins, p), t) for p, t in zip(self.pairs, self.pair_tables)], rounds // 3, rate, least)

    def bins(self, values: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, column, side="right") for e, column in zip(self.edges, values.T)]

    def _cells(self, bins: list[np.ndarray], pair: tuple[int, int]) -> np.ndarray:
        return bins[pair[0]] * len(self.tables[pair[1]]) + bins[pair[1]]

    @staticmethod
    def _split(cells: np.ndarray, gradient: np.ndarray, curvature: np.ndarray, shape: tuple[int, ...], least: int) -> tuple[np.ndarray, float]:
        """The best tree with one cut along each axis: its leaf values by bin, and its gain."""
        size = int(np.prod(shape))
        sums = [np.bincount(cells, w, minlength=size).reshape(shape) for w in (gradient, curvature, None)]
        for axis in range(len(shape)):
            sums = [s.cumsum(axis) for s in sums]
        if len(shape) == 1:
            parts = [[s[:-1], s[-1] - s[:-1]] for s in sums]
        else:
            parts = []
            for s in sums:
                inner, right, below = s[:-1, :-1], s[:-1, -1:], s[-1:, :-1]
                parts.append([inner, right - inner, below - inner, s[-1, -1] - right - below + inner])
        if not parts[0][0].size:
            return np.zeros(shape), 0.0
        gains = sum(g * g / (h + 1.0) for g, h in zip(parts[0], parts[1]))
        gains = np.where(np.min(np.broadcast_arrays(*parts[2]), axis=0) >= least, gains, 0)
        at = np.unravel_index(int(gains.argmax()), gains.shape)
        if gains[at] <= 0:
            return np.zeros(shape), 0.0
        leaves = [float(np.broadcast_to(g, gains.shape)[at] / (np.broadcast_to(h, gains.shape)[at] + 1.0)) for g, h in zip(parts[0], parts[1])]
        sides = [np.arange(n) > cut for n, cut in zip(shape, at)]
        place = sides[0].astype(int) if len(shape) == 1 else 2 * sides[0][:, None].astype(int) + sides[1][None, :]
        return np.array(leaves)[place], float(gains[at])

    def _boost(self, total: np.ndarray, labels: np.ndarray, parts: list[tuple[np.ndarray, np.ndarray]], rounds: int, rate: float, least: int) -> None:
        for _ in range(rounds):
            for cells, table in parts:
                probability = 1 / (1 + np.exp(-total))
                step, _ = self._split(cells, labels - probability, probability * (1 - probability), table.shape, least)
                table += rate * step
                total += rate * step.ravel()[cells]

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        bins = self.bins(values)
        total = self.intercept + sum(t[b] for t, b in zip(self.tables, bins))
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total = total + table[bins[a], bins[b]]
        return 1 / (1 + np.exp(-total))


def fit_quality(features: DataFrame, labels: DataFrame, id_column: str = "doc_id", label_column: str = "quality", most_rows: int = FIT_ROWS) -> AdditiveModel:
    """Fit the model on labelled texts: all of them, or a sample of about ``most_rows``."""
    known = labels.select(F.col(id_column).alias("doc"), F.col(label_column).cast("int").alias("label")).where("label is not null")
    share = min(1.0, most_rows / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("doc"), F.lit(1_000_000)) < share * 1_000_000)
    table = features.join(known, "doc").select("features", "label").toArrow()
    values = np.array(table["features"].to_pylist(), np.float32).reshape(-1, len(FEATURES))
    return AdditiveModel(values, table["label"].to_numpy())


def score_quality(features: DataFrame, model: AdditiveModel, id_column: str = "doc_id") -> DataFrame:
    """(id, score): the probability that a text is good, for each row of ``features``."""
    sent = features.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["features"].flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(sent.value.score(values))], ["doc", "score"])

    id_type = features.schema["doc"].dataType.simpleString()
    return features.mapInArrow(run, f"doc {id_type}, score double").withColumnRenamed("doc", id_column)


def text_quality(docs: DataFrame, labels: DataFrame, fitting, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> DataFrame:
    """Score all texts by a model fitted on the labelled ids for which ``fitting`` (a Column over labels) is true.

    One row per document: the id and score. Texts are read once. Empty and null
    texts get a score too; repeated rows get equal ones. Without labels of both
    kinds every score is the share of label 1.
    """
    features = cut_lineage(text_features(docs, id_column, text_column))
    return score_quality(features, fit_quality(features, labels.where(fitting), id_column, label_column), id_column)

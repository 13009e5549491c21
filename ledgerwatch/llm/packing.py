"""Packing of token sequences into rows of fixed length, as a cutting-stock problem.

A text longer than a row fills whole rows first; what is left of it, and every
shorter text, is placed whole. How many texts of which length lie together is
planned once for the whole corpus, from a histogram of lengths. A linear program
chooses among patterns, each a way to fill a row, and a knapsack solved by
dynamic programming finds the pattern that would improve the plan most, until
none does. Texts are then dealt to rounded numbers of patterns in the order of
their lengths, in groups of bounded size. Each pattern leaves its smallest place
open. The texts that remain go, longest first, where they fit most closely.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from . import bpe
from .frames import cut_lineage, whole_text
from .hashing import row_slices
from .words import WordMemory

LENGTH = 4_096
#: Lengths are planned in so many steps up to a full row.
STEPS = 256
#: Pieces that are dealt together in one task.
GROUP_ROWS = 25_000
#: The plan is good enough once no pattern improves it by more than this share.
GAIN = 1e-3
#: Splits a lower-cased word into the parts that are encoded one by one.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
_SPLIT = regex.compile(SPLIT_PATTERN).findall
#: Latin letters and signs, which Unicode normalisation leaves as they are; special tokens begin with the one left out.
_PLAIN = re.compile("[!-;=-~\x80-\u024f]+").fullmatch
#: Characters that stand for bytes in the tokenizer: visible ones for themselves, those after U+00FF for the others.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_SIGNS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)).difference(_VISIBLE)))}
#: Stands between words that are encoded together.
_BETWEEN = "\x01"
_PROBE = "It's  TWO\u3000cafés, n\u0303 <ÖL>\n42.5% (well-\tknown)"


class WordwiseTokenizer:
    """Encodes texts by way of their words.

    That needs a tokenizer that lowers case, drops white space and splits words
    by SPLIT_PATTERN; it is tried on a short text, and others encode whole texts.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.between = self.whole(_BETWEEN)
        self.parts = WordMemory(self._learn_parts)
        self.words = WordMemory(self._learn)
        self.separable = len(self.between) == 4 and self._by_words([_PROBE]) == [self.whole(_PROBE)]

    def _learn_parts(self, parts: list[str]) -> Iterator[bytes]:
        tokens = self.tokenizer.model.tokenize
        signs = (x if x.isascii() else x.encode().decode("latin-1").translate(_BYTE_SIGNS) for x in parts)
        return (bpe.pack([t.id for t in tokens(x)]) for x in signs)

    def _learn(self, words: list[str]) -> list[bytes]:
        """Packed ids of each word. All but plain words are encoded as one text and told apart by a mark between them."""
        plain = {w: _SPLIT(w.lower()) for w in words if _PLAIN(w)}
        known = self.parts.values(set().union(*plain.values()))
        other = [w for w in words if w not in plain]
        if any(_BETWEEN in w for w in other):
            rest = map(self.whole, other)
        else:
            packed = self.whole(f" {_BETWEEN} ".join(other))
            ids = np.frombuffer(packed, "<u4")
            marks = [-1, *np.flatnonzero(ids == np.frombuffer(self.between, "<u4")[0]).tolist(), len(ids)]
            rest = (packed[4 * a + 4 : 4 * b] for a, b in zip(marks[:-1], marks[1:]))
        return [b"".join(map(known.__getitem__, plain[w])) if w in plain else next(rest) for w in words]

    def whole(self, text: str) -> bytes:
        return bpe.pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _by_words(self, texts: list[str]) -> list[bytes]:
        lowered = (t if "<" in t else t.encode().lower().decode() for t in texts)
        words = [t.replace("\n", " ").split(" ") for t in lowered]
        known = self.words.values(set().union(*words))
        return [b"".join(map(known.__getitem__, w)) for w in words]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as unsigned 32-bit integers, the lowest byte first."""
        return self._by_words(texts) if self.separable else [self.whole(t) for t in texts]


@lru_cache(1)
def _tokenizer(file_name: str) -> WordwiseTokenizer:
    return WordwiseTokenizer(SparkFiles.get(file_name))


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int = 2, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, start, ids, doc_tokens): every text's ids and an end id, cut into pieces of at most ``length``.

    Null counts as empty and gives the end id alone. Repeated rows give repeated
    pieces; other columns are not read.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    name, id_type = tokenizer_path.rstrip("/").rpartition("/")[2], docs.schema[id_column].dataType.simpleString()
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(name)
        for batch in batches:
            for first, stop in row_slices(batch["text"]):
                part = batch.slice(first, stop - first)
                encoded = [ids + end for ids in tokenizer.encode(part["text"].to_pylist())]
                cuts = [(i, at) for i, ids in enumerate(encoded) for at in range(0, len(ids), 4 * length)]
                yield pa.RecordBatch.from_arrays([
                    part["doc"].take(pa.array([i for i, _ in cuts])),
                    pa.array([at // 4 for _, at in cuts], pa.int64()),
                    pa.array([encoded[i][at : at + 4 * length] for i, at in cuts], pa.binary()),
                    pa.array([len(encoded[i]) // 4 for i, _ in cuts], pa.int64()),
                ], ["doc", "start", "ids", "doc_tokens"])

    rows = docs.select(F.col(id_column).alias("doc"), whole_text(text_column).alias("text"))
    return rows.mapInArrow(run, f"doc {id_type}, start bigint, ids binary, doc_tokens bigint").withColumnRenamed("doc", id_column)


def best_pattern(worth: np.ndarray) -> tuple[float, np.ndarray]:
    """The most valuable way to fill a row: its value, and how many pieces of each size it has.

    ``worth`` has the value of a piece of 1, 2, ... steps; a row has as many steps as there are sizes.
    """
    steps = len(worth)
    best, last = np.zeros(steps + 1), np.zeros(steps + 1, np.int64)
    for room in range(1, steps + 1):
        values = best[room - 1 :: -1][:room] + worth[:room]
        last[room] = values.argmax()
        best[room] = values[last[room]]
    pattern, room = np.zeros(steps), steps
    while room > 0:
        pattern[last[room]] += worth[last[room]] > 0
        room -= last[room] + 1
    return best[steps], pattern


def plan_patterns(wanted: np.ndarray, gain: float = GAIN) -> tuple[np.ndarray, np.ndarray]:
    """Patterns, a row each, and how often to use them so that few rows hold all wanted pieces.

    Solves the linear program over all patterns by the simplex method. Patterns
    are only made once they are to enter the plan.
    """
    steps = len(wanted)
    sizes = np.flatnonzero(wanted)
    patterns = np.zeros((len(sizes), steps))
    patterns[np.arange(len(sizes)), sizes] = steps // (sizes + 1)
    inverse = np.diag(1 / patterns[np.arange(len(sizes)), sizes]) if len(sizes) else np.zeros((0, 0))
    uses = inverse @ wanted[sizes]
    while len(sizes):
        worth = np.zeros(steps)
        worth[sizes] = np.maximum(0, inverse.sum(0))
        value, pattern = best_pattern(worth)
        if value <= 1 + gain:
            break
        change = inverse @ pattern[sizes]
        ratios = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratios.argmin())
        uses = np.maximum(0, uses - ratios[out] * change)
        uses[out] = ratios[out]
        patterns[out] = pattern
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    return patterns.astype(np.int64), uses


def deal(lengths: np.ndarray, patterns: np.ndarray, uses: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Number of the row in which each piece lies, and its place there. No piece is longer than a row."""
    step = length // patterns.shape[1] if patterns.size else length
    ranked = np.argsort(-lengths, kind="stable")
    size_of = -(-lengths[ranked] // step) - 1
    row_of, room = np.full(len(lengths), -1), []
    # of equal sizes, pieces are taken from the longest on
    first, after = np.searchsorted(-size_of, -np.arange(patterns.shape[1])), np.searchsorted(-size_of, -np.arange(patterns.shape[1]), side="right")
    for pattern, n in zip(patterns, uses):
        sizes = np.flatnonzero(pattern)
        if not len(sizes):
            continue
        each = pattern.copy()
        each[sizes[0]] -= 1
        sizes = np.flatnonzero(each)
        copies = min([int(n), *((after[sizes] - first[sizes]) // each[sizes])])
        left = np.full(copies, length)
        for size in sizes:
            taken = ranked[first[size] : first[size] + copies * each[size]].reshape(each[size], copies)
            first[size] += taken.size
            row_of[taken] = len(room) + np.arange(copies)
            left -= lengths[taken].sum(0)
        room.extend(left.tolist())
    gaps = sorted((gap, row) for row, gap in enumerate(room))
    for piece in ranked[row_of[ranked] < 0].tolist():
        at = bisect_left(gaps, (lengths[piece], -1))
        gap, row = gaps.pop(at) if at < len(gaps) else (length, len(room))
        if row == len(room):
            room.append(length)
        row_of[piece] = row
        if gap > lengths[piece]:
            insort(gaps, (gap - int(lengths[piece]), row))
    order = np.lexsort((-lengths, row_of))
    ends = np.cumsum(lengths[order])
    begins = ends - lengths[order]
    starts = np.flatnonzero(np.diff(row_of[order], prepend=-1))
    place = np.zeros(len(lengths), np.int64)
    place[order] = begins - np.repeat(begins[starts], np.diff(starts, append=len(order)))
    return row_of, place


def pack(pieces: DataFrame, length_column: str = "length", length: int = LENGTH, steps: int = STEPS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: the row that each lies in, and where it begins there.

    Lengths are whole numbers from 1 to ``length``; others raise an error.
    Pieces in a row follow each other without gaps. All columns are kept, so
    their names can't be those of the two new ones.
    """
    pieces = cut_lineage(pieces)
    size = F.ceil(F.col(length_column) / (length // steps)).cast("int")
    counts = dict(pieces.groupBy(size).count().collect())
    if any(s is None or not 1 <= s <= steps for s in counts):
        raise ValueError(f"lengths must lie between 1 and {length}")
    wanted = np.array([counts.get(i + 1, 0) for i in range(steps)], np.float64)
    patterns, uses = plan_patterns(wanted)
    total = max(1, int(wanted.sum()))
    groups = -(-total // group_rows)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    columns = pieces.columns

    def place(group: pa.Table) -> pa.Table:
        lengths = group[length_column].to_numpy().astype(np.int64)
        rows, offsets = deal(lengths, patterns, uses * len(lengths) / total, length)
        number = group["group of pieces"][0].as_py()
        kept = {c: group[c] for c in columns}
        return pa.table(kept | {"sequence_id": pa.array((number << 32) + rows), "offset": pa.array(offsets)})

    # rows are numbered after the checkpoint, where they keep their places
    group = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))
    grouped = pieces.withColumn("group of pieces", group).groupBy("group of pieces")
    return grouped.applyInArrow(place, f"{schema}, sequence_id bigint, offset bigint")

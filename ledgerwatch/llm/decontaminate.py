"""Benchmark decontamination: short test items found inside long documents.

Items are partitioned by the size of their word 5-gram sets, with sizes
doubling from class to class. For a class of up to ``u`` n-grams, a document is
seen as overlapping windows of ``2u`` n-grams, so that an item always lies
whole in a window of similar size and MinHash can find it however long the
document is. An item and a window with a common MinHash value make a candidate,
which counts only if enough of the item's n-grams truly occur in the document.
Items with too few different n-grams for their windows are looked up by each of
their n-grams instead.

Documents are read where they lie and never shuffled. Items are sent to all
tasks in blocks of bounded size; a larger benchmark takes more passes.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import whole_text
from .hashing import mix, row_slices, shingle_hashes

WORDS = 5
SMALLEST_CLASS = 8
PASS_BYTES = 8_000_000


def minhashes_for(threshold: float, recall: float) -> int:
    """MinHash values needed to find an item whose share ``threshold`` lies in a window of four times its size."""
    similarity = threshold / (4 + 1 - threshold)
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity))


def word_runs(text: str | None) -> set[str]:
    """The distinct runs of five words; all words if there are fewer; none if there is none."""
    words = (text or "").lower().split()
    if len(words) < WORDS:
        return {" ".join(words)} if words else set()
    return {" ".join(words[i : i + WORDS]) for i in range(len(words) - WORDS + 1)}


class ItemIndex:
    """MinHash values of a block of items, by size class, and the n-grams of items that have few."""

    def __init__(self, items: pa.Table, minhashes: int) -> None:
        text = items["text"].combine_chunks()
        text = text.chunk(0) if isinstance(text, pa.ChunkedArray) and text.num_chunks else text
        self.ids = items["item"].to_pylist()
        self.runs = [word_runs(t) for t in items["text"].to_pylist()]
        self.multipliers = (mix(np.arange(1, minhashes + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)
        found: dict[tuple[int, int], dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        few: dict[int, list[int]] = defaultdict(list)
        hashes, bounds = shingle_hashes(text, WORDS) if len(items) else (np.empty(0, np.uint64), np.zeros(1, int))
        hashes = (hashes >> np.uint64(32)).astype(np.uint32)
        for i, (start, stop) in enumerate(zip(bounds[:-1], bounds[1:])):
            if stop > start:
                level = max(0, math.ceil(math.log2((stop - start) / SMALLEST_CLASS)))
                different = np.unique(hashes[start:stop])
                if 4 * len(different) < 2 * SMALLEST_CLASS << level:
                    for value in different.tolist():
                        few[value].append(i)
                    continue
                for k, m in enumerate(self.multipliers):
                    found[level, k][int((hashes[start:stop] * m).min())].append(i)
        self.few, self.few_values = dict(few), np.array(sorted(few), np.uint32)
        self.values = {key: dict(by_value) for key, by_value in found.items()}
        self.seen = {}
        for key, by_value in self.values.items():
            self.seen[key] = np.zeros(1 << 16, bool)
            self.seen[key][np.fromiter(by_value, np.uint32) >> 16] = True
        self.levels = max((level for level, _ in self.values), default=-1) + 1

    def candidates(self, column: pa.Array) -> set[tuple[int, int]]:
        """Pairs of a text's position and an item's that share a MinHash value in some window, or an n-gram of an item with few."""
        hashes, bounds = shingle_hashes(column, WORDS)
        found: set[tuple[int, int]] = set()
        if not len(hashes):
            return found
        hashes = (hashes >> np.uint64(32)).astype(np.uint32)
        if self.few:
            places = np.flatnonzero(np.isin(hashes, self.few_values))
            for at, owner in zip(places, np.searchsorted(bounds, places, side="right") - 1):
                found.update((int(owner), item) for item in self.few[int(hashes[at])])
        if not self.levels:
            return found
        counts, starts, owners = np.diff(bounds), [], []
        width = SMALLEST_CLASS
        for _ in range(self.levels):
            counts = -(-counts // width)
            ends = np.cumsum(counts)
            owner = np.repeat(np.arange(len(counts)), counts)
            begin = (bounds if not starts else np.concatenate([[0], np.cumsum(before)]))[owner]
            starts.append(begin + width * (np.arange(len(owner)) - (ends - counts)[owner]))
            owners.append(owner)
            before, width = counts, 2
        for k, m in enumerate(self.multipliers):
            least = hashes * m
            for level in range(self.levels):
                least = np.minimum.reduceat(least, starts[level])
                by_value = self.values.get((level, k))
                if by_value is None:
                    continue
                # a window is two blocks; a block's minimum is the window's if the other block's isn't lower
                for at in np.flatnonzero(self.seen[level, k][least >> 16]):
                    for item in by_value.get(int(least[at]), ()):
                        near = [x for x in (at - 1, at + 1) if 0 <= x < len(least) and owners[level][x] == owners[level][at]]
                        if not near or any(least[x] >= least[at] for x in near):
                            found.add((int(owners[level][at]), item))
        return found


def contaminated(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    threshold: float = 0.8,
    recall: float = 0.999,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Each document and each item of which it holds at least ``threshold``.

    Columns: the document's id, the item's id and containment, the share of the
    item's distinct word 5-grams that occur in the document. Null and empty
    texts hold nothing and are held by nothing; an item of fewer than five
    words is found only in a document that is equal to it. Repeated rows give
    repeated results; other columns of either table are not read.
    """
    spark = docs.sparkSession
    minhashes = minhashes_for(threshold, recall)
    wanted = items.select(F.col(item_id_column).alias("item"), whole_text(item_text_column).alias("text"))
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(size / pass_bytes))
    read = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    types = docs.schema[id_column].dataType.simpleString(), items.schema[item_id_column].dataType.simpleString()

    def search(block: DataFrame) -> DataFrame:
        sent = spark.sparkContext.broadcast(ItemIndex(block.toArrow(), minhashes))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = sent.value
            for batch in batches:
                rows, found, shares = [], [], []
                for start, stop in row_slices(batch["text"]):
                    part, runs_of = batch["text"].slice(start, stop - start), {}
                    for row, item in sorted(index.candidates(part)):
                        if row not in runs_of:
                            runs_of = {row: word_runs(part[row].as_py())}
                        share = len(index.runs[item] & runs_of[row]) / len(index.runs[item])
                        if share >= threshold:
                            rows.append(start + row)
                            found.append(index.ids[item])
                            shares.append(share)
                docs_ = batch["doc"].take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays([docs_, pa.array(found, index_type), pa.array(shares, pa.float64())], ["doc", "item", "containment"])

        return read.mapInArrow(find, f"doc {types[0]}, item {types[1]}, containment double")

    index_type = wanted.select("item").limit(0).toArrow().schema.field("item").type
    blocks = [wanted.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == i) for i in range(passes)]
    found = reduce(DataFrame.union, [search(b) for b in blocks])
    return found.select(F.col("doc").alias(id_column), F.col("item").alias("item_id"), "containment")

"""Fill-in-the-middle training texts: prefix, suffix and middle in an order that asks for the middle.

A text is cut between lines. Its lines and code points are counted in blocks of
fixed size, and the counts are kept in a Fenwick tree: each node sums as many
blocks as the lowest set bit of its number. Going down the tree by halving steps
finds the block of a cut, and only that block is searched for the line's end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import whole_text
from .hashing import row_slices

BLOCK_BYTES = 4_096
#: Stand before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
NEWLINE = 10


class LineIndex:
    """Finds where the first k lines of a UTF-8 text end, in bytes and in code points."""

    def __init__(self, data: bytes, block: int = BLOCK_BYTES) -> None:
        self.codes, self.block = np.frombuffer(data, np.uint8), block
        starts = np.arange(0, len(data), block)
        kinds = np.stack([self.codes == NEWLINE, self.codes & 0xC0 != 0x80], axis=1)
        sums = np.zeros((len(starts) + 1, 2), np.int64)
        if len(starts):
            np.cumsum(np.add.reduceat(kinds, starts, axis=0, dtype=np.int64), axis=0, out=sums[1:])
        node = np.arange(len(sums))
        self.tree = sums - sums[node & (node - 1)]
        self.newlines, self.code_points = sums[-1].tolist()
        self.lines = self.newlines + int(len(data) > 0 and data[-1] != NEWLINE)

    def end_of(self, lines: int) -> tuple[int, int]:
        """Bytes and code points of the first ``lines`` lines."""
        if lines <= 0:
            return 0, 0
        if lines > self.newlines:
            return len(self.codes), self.code_points
        at, before, points = 0, 0, 0
        step = 1 << (len(self.tree) - 1).bit_length()
        while step := step >> 1:
            if at + step < len(self.tree) and before + self.tree[at + step, 0] < lines:
                at += step
                before, points = before + self.tree[at, 0], points + self.tree[at, 1]
        inside = self.codes[at * self.block : (at + 1) * self.block]
        end = int(np.flatnonzero(inside == NEWLINE)[lines - before - 1]) + 1
        return at * self.block + end, int(points + np.count_nonzero(inside[:end] & 0xC0 != 0x80))


def _draws(id_column: str, seed: int) -> list[Column]:
    """Four numbers below 2**32 that follow from the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]


def fill_in_middle(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = 7,
    changed_percent: int = 100,
    suffix_first_percent: int = 50,
    markers: tuple[str, str, str] = MARKERS,
) -> DataFrame:
    """One row per document: the id, n (lines), form, prefix_chars, middle_chars and output.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``. Plain texts come out as they are: those that are null
    or empty, those that contain a marker, and those not drawn to be changed.
    Their lengths are null. Cuts and forms follow from the seed and the id, so
    repeated rows, and different texts that share an id or have none, are drawn
    alike. Other columns of ``docs`` are not read.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    marks = [m.encode() for m in markers]
    before, after, middle_mark = marks

    def change(text: bytes, draws: list[int]) -> tuple[int, str, int | None, int | None, bytes]:
        index = LineIndex(text)
        if not text or draws[2] % 100 >= changed_percent or any(m in text for m in marks):
            return index.lines, "plain", None, None, text
        cuts = sorted(x % (index.lines + 1) for x in draws[:2])
        (first, prefix_chars), (second, both_chars) = map(index.end_of, cuts)
        prefix, middle, suffix = text[:first], text[first:second], text[second:]
        if draws[3] % 100 < suffix_first_percent:
            form, parts = "spm", (after, suffix, before, prefix)
        else:
            form, parts = "psm", (before, prefix, after, suffix)
        return index.lines, form, prefix_chars, both_chars - prefix_chars, b"".join((*parts, middle_mark, middle))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in row_slices(batch["text"]):
                part = batch.slice(start, stop - start)
                draws = zip(*(part[f"draw{i}"].to_pylist() for i in range(4)))
                found = list(zip(*(change(t.as_py(), d) for t, d in zip(part["text"], draws))))
                types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([part["doc"], *map(pa.array, found, types)], ["doc", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(F.col(id_column).alias("doc"), whole_text(text_column).cast("binary").alias("text"), *_draws(id_column, seed))
    changed = rows.mapInArrow(run, f"doc {id_type}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output binary")
    return changed.withColumn("output", F.col("output").cast("string")).withColumnRenamed("doc", id_column)


def restored(output: str = "output", form: str = "form", markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, "|".join(map(re.escape, markers)), -1)
    # nothing stands before the first marker
    suffix_first = F.concat(parts[2], parts[3], parts[1])
    return F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2])).when(F.col(form) == "spm", suffix_first).otherwise(F.col(output))

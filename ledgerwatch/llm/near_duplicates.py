"""Similarity join of documents on the Jaccard similarity of their word n-grams.

1. Rows with the same lower-cased text become one node, so copies are never compared.
2. Each node gets MinHash values in bands; rows and bands follow from the
   threshold and the wanted recall. Nodes that share a band hash are linked to
   the smallest node with that hash, and connected candidates get one number.
3. Connected candidates are brought together, whole texts once for most of them,
   and every pair among them is verified on the full n-gram sets by counting common
   n-grams. A set that is too large for a task is compared band by band, so that
   chance links that chain many texts together cost nothing; each pair counts in
   the first band that it shares. Where nearly all of a large set is alike, it is cut
   into blocks instead, and each pair of blocks is a task of its own.

Only counts and links to a group's root leave a task, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .frames import cut_lineage, whole_text
from .hashing import mix, row_slices, shingle_hashes

WORDS = 5
HASHES = 256
BLOCK = 1_000
USUAL_BYTES = 32_768


def banding(threshold: float, recall: float, hashes: int = HASHES) -> tuple[int, int]:
    """(bands, rows): the most rows a band with which pairs at the threshold are found with the wanted recall."""
    for rows in range(hashes, 0, -1):
        bands = hashes // rows
        if 1 - (1 - threshold**rows) ** bands >= recall:
            return bands, rows
    raise ValueError(f"{hashes} hashes can't reach a recall of {recall} at {threshold}")


def band_hashes(column: pa.Array, bands: int, rows: int, words: int = WORDS) -> np.ndarray:
    """A row of ``bands`` integers for each text; texts without words get zeros."""
    multipliers = (mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)
    out = np.zeros((len(column), bands), np.int64)
    for start, stop in row_slices(column):
        runs, bounds = shingle_hashes(column.slice(start, stop - start), words)
        full = np.flatnonzero(np.diff(bounds))
        if not len(full):
            continue
        runs, firsts = (runs >> np.uint64(32)).astype(np.uint32), bounds[full]
        for band in range(bands):
            code = np.full(len(full), band + 1, np.uint64)
            for k in range(band * rows, (band + 1) * rows):
                code = mix(code ^ np.minimum.reduceat(runs * multipliers[k], firsts))
            out[start + full, band] = code.view(np.int64)
    return out


def similar_pairs(column: pa.Array, threshold: float, left: int | None = None, words: int = WORDS) -> Iterator[tuple[int, np.ndarray]]:
    """For each text, the later texts whose n-gram sets are similar enough.

    With ``left``, only pairs of one of the first ``left`` texts and one of the rest.
    """
    runs, bounds = shingle_hashes(column, words)
    owner = np.repeat(np.arange(len(column)), np.diff(bounds))
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
    runs, owner = runs[first], owner[first]
    sizes = np.bincount(owner, minlength=len(column))
    by_run = np.argsort(runs, kind="stable")
    sorted_runs, holders = runs[by_run], owner[by_run]
    begins, ends = np.searchsorted(sorted_runs, runs), np.searchsorted(sorted_runs, runs, side="right")
    own = np.concatenate([[0], np.cumsum(sizes)])
    for i in range(len(column) if left is None else left):
        mine = slice(own[i], own[i + 1])
        shared = ends[mine] - begins[mine] > 1
        if shared.sum() < threshold * sizes[i] or not sizes[i]:
            continue
        lists = [holders[b:e] for b, e in zip(begins[mine][shared], ends[mine][shared])]
        common = np.bincount(np.concatenate(lists), minlength=len(column))
        common[: i + 1 if left is None else left] = 0
        found = np.flatnonzero(common)
        found = found[common[found] >= threshold * (sizes[i] + sizes[found] - common[found]) - 1e-9]
        if len(found):
            yield i, found


def _verified(threshold: float, words: int):
    """Per group of candidates: each node's number of similar rows, and links that connect them."""

    def verify(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        side = group["right_side"].to_numpy()
        order = np.argsort(side, kind="stable")
        group, side = group.take(pa.array(order)), side[order]
        left = int((~side).sum()) if group["crossing"][0].as_py() else None
        text = group["text"].combine_chunks()
        text = text if isinstance(text, pa.Array) else text.chunk(0)
        node, copies = group["node"].to_numpy(), group["copies"].to_numpy()
        band = group["band"][0].as_py()
        if band >= 0:
            signs = np.array(group["bands"].to_pylist())
        links, parent = np.zeros(len(node), np.int64), np.arange(len(node))

        def root(i: int) -> int:
            while parent[i] != i:
                parent[i] = parent[parent[i]]
                i = parent[i]
            return i

        for i, found in similar_pairs(text, threshold, left, words):
            if band >= 0:
                found = found[(signs[found] == signs[i]).argmax(axis=1) == band]
            links[i] += copies[found].sum()
            links[found] += copies[i]
            for j in found:
                parent[root(j)] = root(i)
        roots = np.array([root(i) for i in range(len(node))], np.int64)
        return pa.table({"node": node, "root": node[roots], "links": links})

    return verify


def _texts_sent(size: str, block: int):
    """How many texts go to tasks when a set is cut into blocks that are compared in pairs."""
    return F.col(size) * F.ceil(F.col(size) / block)


def comparison_groups(sets: DataFrame, bands: int, block: int = BLOCK) -> DataFrame:
    """Who is compared with whom: a row for each node and each group that it is part of.

    ``sets`` has node, component, weight and bands. Rows that agree in band, unit,
    low and high are one group. In a crossing group, only pairs of a node on the
    right side and one on the left are compared, otherwise all. band is -1 where a
    group holds whole components; elsewhere its nodes agree in that band.
    """
    sizes = sets.groupBy("component").agg(F.sum("weight").alias("size"))
    total, largest = sizes.agg(F.sum("size"), F.max("size")).first()
    bins = max(1, math.ceil((total or 0) / block))
    whole = sets.join(sizes, "component")
    unit = F.when(F.col("size") <= block, F.pmod(F.xxhash64("component"), F.lit(bins))).otherwise(-1 - F.col("component"))
    by_band = None
    if (largest or 0) > block:
        placed = whole.where(F.col("size") > block).select("component", "node", "weight", "bands", F.posexplode("bands").alias("band", "unit"))
        ends = [end(F.col("bands")[k]).alias(f"{name}{k}") for k in range(bands) for name, end in (("least", F.min), ("most", F.max))]
        met_before = reduce(or_, [(F.col("band") > k) & (F.col(f"least{k}") == F.col(f"most{k}")) for k in range(bands)])
        places = placed.groupBy("component", "band", "unit").agg(F.count("*").alias("n"), F.sum("weight").alias("size"), *ends)
        places = cut_lineage(places.where((F.col("n") > 1) & ~met_before).select("component", "band", "unit", "size"))
        sent = places.groupBy("component").agg(F.sum(_texts_sent("size", block)).alias("sent"))
        loose = cut_lineage(sizes.join(sent, "component").where(F.col("sent") < _texts_sent("size", block)).select("component"))
        by_band = placed.drop("weight").join(places.join(loose, "component", "left_semi"), ["component", "band", "unit"])
        whole = whole.join(loose, "component", "left_anti")
    members = whole.select("node", F.lit(-1).alias("band"), unit.alias("unit"), "size", F.lit(None).cast("array<bigint>").alias("bands"))
    if by_band is not None:
        members = members.union(by_band.select("node", "band", "unit", "size", "bands"))
    parts = F.ceil(F.col("size") / block).cast("int")
    members = members.withColumns({"parts": parts, "part": F.pmod(F.xxhash64("node"), parts).cast("int")})
    members = members.select("node", "band", "unit", "bands", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    return members.select(
        "node", "band", "unit", "bands", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
        (F.col("part") != F.col("other")).alias("crossing"), (F.col("part") > F.col("other")).alias("right_side"),
    )


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = 0.8,
    recall: float = 0.99,
    words: int = WORDS,
    hashes: int = HASHES,
    block: int = BLOCK,
) -> DataFrame:
    """One row per document: the id, class_id, n_links and kept.

    Documents are linked if the Jaccard similarity of their n-gram sets is at
    least ``threshold``. A class is what links connect, directly or through
    others; class_id is its smallest id. n_links counts the other rows that a
    document is linked to, copies included. One row of each class is kept.
    Equal texts apart from case are always linked, except that texts without
    words, null among them, link to nothing and stay. Rows that repeat an id
    are copies of each other if their texts are equal. Other columns of
    ``docs`` are not read. At least the share ``recall`` of links at the threshold is
    found, and more of closer ones. A task compares about ``block`` texts of usual
    length; a long text counts as several.
    """
    bands, rows = banding(threshold, recall, hashes)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = band_hashes(batch["text"], bands, rows, words)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), bands).cast(pa.list_(pa.int64()))
            weight = pc.add(pc.divide(pc.binary_length(batch["text"]).cast(pa.int64()), USUAL_BYTES), 1)
            yield pa.RecordBatch.from_arrays([batch["doc"], batch["code"], weight, lists], ["doc", "code", "weight", "bands"])

    id_type = docs.schema[id_column].dataType.simpleString()
    code = F.unhex(F.md5(F.lower(F.col("text")).cast("binary")))
    read = docs.select(F.col(id_column).alias("doc"), whole_text(text_column).alias("text")).select("doc", "text", code.alias("code"))
    signed = read.mapInArrow(sign, f"doc {id_type}, code binary, weight bigint, bands array<bigint>").where("bands[0] != 0")
    nodes = signed.groupBy("code").agg(F.min("doc").alias("holder"), F.count("*").alias("copies"), F.first("weight").alias("weight"), F.first("bands").alias("bands"))
    nodes = cut_lineage(nodes).withColumn("node", F.monotonically_increasing_id())

    placed = nodes.select("node", F.explode("bands").alias("place"))
    meeting = placed.groupBy("place").agg(F.min("node").alias("least"), F.count("*").alias("n")).where("n > 1")
    candidates = cut_lineage(components(placed.join(meeting.select("place", "least"), "place").select("node", "least")))

    grouped = comparison_groups(candidates.join(nodes.select("node", "weight", "bands"), "node"), bands, block)
    wanted = candidates.join(nodes.select("node", "code", "holder", "copies"), "node").select("node", "code", "holder", "copies")
    texts = read.join(wanted.withColumnRenamed("code", "wanted"), (F.col("code") == F.col("wanted")) & F.col("doc").eqNullSafe(F.col("holder")))
    texts = texts.select("node", "copies", "text").dropDuplicates(["node"])
    groups = grouped.join(texts, "node").groupBy("band", "unit", "low", "high")
    verified = cut_lineage(groups.applyInArrow(_verified(threshold, words), "node bigint, root bigint, links bigint"))

    classes = components(verified.select("node", "root"))
    links = verified.groupBy("node").agg(F.sum("links").alias("links"))
    known = nodes.select("node", "code", "holder", "copies").join(links, "node", "left").join(classes, "node", "left")
    known = cut_lineage(known.select("code", "holder", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "node").alias("class")))
    least = known.groupBy("class").agg(F.min("holder").alias("class_id"), F.min(F.struct(F.col("holder").isNull(), "holder", "code")).alias("first"))
    known = known.join(least, "class").select("code", "class_id", "copies", "links", (F.col("first.code") == F.col("code")).alias("chosen"))

    rows_ = cut_lineage(read.select("doc", "code")).withColumn("row", F.monotonically_increasing_id())
    first = rows_.groupBy("code").agg(F.min(F.struct(F.col("doc").isNull(), "doc", "row")).alias("first")).select("code", F.col("first.row").alias("first_row"))
    per_code = first.join(known, "code", "left")
    alone = F.col("class_id").isNull() & F.col("copies").isNull()
    return rows_.join(per_code, "code").select(
        F.col("doc").alias(id_column),
        F.when(alone, F.col("doc")).otherwise(F.col("class_id")).alias("class_id"),
        F.when(alone, F.lit(0)).otherwise(F.col("links") + F.col("copies") - 1).cast("long").alias("n_links"),
        F.when(alone, F.lit(True)).otherwise(F.col("chosen") & (F.col("row") == F.col("first_row"))).alias("kept"),
    )

"""Exact duplicates by deterministic block naming.

Every text is cut into blocks of fixed size. Equal blocks get the same integer
name, from the place of the block in the sorted distinct blocks of its bucket.
Adjacent pairs of names are then named in the same way, and so on, until one
name is left for each text. Two texts have the same name exactly if they are
equal: names come from comparing whole blocks, never from hashes alone.

Blocks of text are shuffled once. A block that makes up a large share of all
blocks would end in one task; such blocks, of which there can only be few, are
found first by counting digests, named on their own and joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .frames import cut_lineage, whole_text

WHITE_SPACE = r"[\x20\x09-\x0D]+"
BLOCK_BYTES = 16_384
#: A block is frequent if it makes up at least one in so many; the list of them can't be longer.
FREQUENT_SHARE = 1_000
BUCKET_BITS = 18
RANK_BITS = 38


def normalised(column: str = "text") -> Column:
    """The text with each run of ASCII white space replaced by one space; null is empty."""
    return F.regexp_replace(whole_text(column), WHITE_SPACE, " ")


def _bucket(*keys: Column) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(1 << BUCKET_BITS))


def _sorted_name(bucket: str, *keys: str) -> Column:
    """Bucket and rank among the bucket's distinct keys, as one integer."""
    rank = F.dense_rank().over(Window.partitionBy(bucket).orderBy(*keys)).cast("long")
    return F.shiftleft(F.col(bucket), RANK_BITS) + rank


def _blocks(docs: DataFrame, id_column: str, text_column: str, block_bytes: int) -> DataFrame:
    """doc, digest of the text, number of blocks, position and bytes of each block."""
    rows = docs.select(F.col(id_column).alias("doc"), normalised(text_column).alias("norm"))
    rows = rows.select("doc", F.unhex(F.sha2("norm", 256)).alias("digest"), F.col("norm").cast("binary").alias("norm"))
    size = F.greatest(F.lit(1), F.ceil(F.octet_length("norm") / block_bytes)).cast("int")
    rows = rows.select("doc", "digest", "norm", size.alias("size"))
    return rows.select("doc", "digest", "norm", "size", F.explode(F.sequence(F.lit(0), F.col("size") - 1)).alias("at")).select(
        "doc", "digest", "size", "at", F.expr(f"substring(norm, at * {block_bytes} + 1, {block_bytes})").alias("block")
    )


def _frequent_blocks(docs: DataFrame, id_column: str, text_column: str, blocks: DataFrame, block_bytes: int) -> DataFrame:
    """Name of each block that makes up a large share of all blocks (at most FREQUENT_SHARE rows)."""
    counts = blocks.groupBy(F.xxhash64("block").alias("code")).agg(
        F.count("*").alias("n"), F.min(F.struct("doc", "at")).alias("first")
    )
    counts = cut_lineage(counts)
    total = counts.agg(F.sum("n")).first()[0] or 0
    firsts = counts.where((F.col("n") > 1) & (F.col("n") * FREQUENT_SHARE >= total)).select("code", "first.*")
    holders = F.broadcast(firsts.select(F.col("doc").alias("holder")).distinct())
    held = docs.join(holders, F.col(id_column).eqNullSafe(F.col("holder")), "left_semi")
    wanted = firsts.select(F.col("doc").alias("holder"), F.col("at").alias("place"), F.col("code").alias("frequent"))
    # rows that share an id, or have none, hold other blocks at the same place
    same = F.col("doc").eqNullSafe(F.col("holder")) & (F.col("at") == F.col("place")) & (F.xxhash64("block") == F.col("frequent"))
    found = _blocks(held, id_column, text_column, block_bytes).join(F.broadcast(wanted), same, "left_semi")
    distinct = found.groupBy("block").agg(F.lit(1).alias("one"))
    order = F.row_number().over(Window.partitionBy("one").orderBy("block")).cast("long")
    return distinct.select("block", (-order).alias("frequent_name"))


def text_names(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: doc, digest (SHA-256 of the normalised text), level and name.

    Texts are equal exactly if level and name are equal.
    """
    blocks = _blocks(docs, id_column, text_column, block_bytes)
    frequent = _frequent_blocks(docs, id_column, text_column, blocks, block_bytes)
    rows = blocks.join(F.broadcast(frequent), "block", "left")
    known = F.col("frequent_name").isNotNull()
    rows = rows.select(
        "doc", "digest", "size", "at", "frequent_name",
        F.when(~known, F.col("block")).alias("block"),
        F.when(known, _bucket(F.col("doc"), F.col("at"))).otherwise(_bucket(F.col("block"))).alias("bucket"),
    )
    named = cut_lineage(rows.select(
        "doc", "digest", "size", "at", F.coalesce("frequent_name", _sorted_name("bucket", "block")).alias("name")
    ))
    done = named.where("size = 1").select("doc", "digest", F.lit(0).alias("level"), "name")
    rest, level = named.where("size > 1").select("doc", "digest", "size", "at", "name").distinct(), 0
    longest = named.agg(F.max("size")).first()[0] or 1
    whole = None
    while longest > 1:
        level, longest = level + 1, (longest + 1) // 2
        half = F.shiftright("at", 1)
        pairs = cut_lineage(rest.groupBy("doc", "digest", F.ceil(F.col("size") / 2).cast("int").alias("size"), half.alias("at")).agg(
            F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(0)).alias("right"),
        ))
        names = pairs.groupBy("left", "right").agg(F.lit(1).alias("one")).withColumn("bucket", _bucket(F.col("left"), F.col("right")))
        names = names.select("left", "right", _sorted_name("bucket", "left", "right").alias("name"))
        rest = cut_lineage(pairs.join(names, ["left", "right"]).select("doc", "digest", "size", "at", "name"))
        ready = rest.where("size = 1").select("doc", "digest", F.lit(level).alias("level"), "name")
        whole = ready if whole is None else whole.union(ready)
        rest = rest.where("size > 1")
    if whole is None:
        return done
    long_docs = named.where("size > 1 and at = 0").select(F.col("doc").alias("d"), F.col("digest").alias("g"))
    long_done = long_docs.join(whole, F.col("d").eqNullSafe(F.col("doc")) & (F.col("g") == F.col("digest")))
    return done.union(long_done.select("doc", "digest", "level", "name"))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document with the document that stands for its text.

    Columns: the id, keep_id (smallest id among equal texts), group_size, kept
    and text_sha256. Texts are compared after normalising white space; null
    counts as empty. Rows that repeat an id each get a row, of which one stays;
    a row without an id stays only where no equal text has one. Other columns of
    ``docs`` are not read.
    """
    names = cut_lineage(text_names(docs, id_column, text_column, block_bytes)).withColumn("row", F.monotonically_increasing_id())
    first = F.min(F.struct(F.col("doc").isNull().alias("unnamed"), "doc", "row")).alias("first")
    groups = names.groupBy("level", "name").agg(first, F.count("*").alias("group_size"))
    return names.join(groups, ["level", "name"]).select(
        F.col("doc").alias(id_column),
        F.col("first.doc").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )

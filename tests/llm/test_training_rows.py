"""Fill-in-the-middle texts, clusters and packed rows against plain versions. All data is made up for the tests."""

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerwatch.llm import clusters, infilling, jobs, packing
from tests.llm.test_corpus import ODD, prose, table

LINED = ["a\nbb\n\nccc", "\n", "no line end", "ends\n", "é\n日本\n" * 3000, prose(1, 900).replace(" ka", "\nka"), "has <S> inside\n", "a<\nP>b\n>"]


def plain_infilling(doc_id, text):
    """The definition, written with string functions alone."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(m in text for m in infilling.MARKERS):
        return len(lines), "plain", None, None, text
    first, second = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:first]), "".join(lines[first:second]), "".join(lines[second:])
    if h4 % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_equals_the_plain_version_and_is_undone(spark):
    texts = [*ODD, *LINED * 6, "<P>"]
    docs = table(spark, texts).union(table(spark, LINED[:2])).union(table(spark, ["x\ny"]).withColumn("doc_id", F.lit(None)))
    rows = docs.select("doc_id", "text").collect()
    got = infilling.fill_in_middle(docs).withColumn("restored", infilling.restored()).collect()
    want = [(r.doc_id, *plain_infilling(r.doc_id, r.text), r.text or "") for r in rows]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0
    assert infilling.fill_in_middle(docs, changed_percent=0).where("form != 'plain'").count() == 0


@pytest.mark.parametrize("block", [1, 7, 64])
def test_lines_are_found_in_any_block(block):
    text = "".join(random.Random(block).choices("ab\né日", k=500))
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    index = infilling.LineIndex(text.encode(), block)
    assert index.lines == len(lines)
    for k in range(len(lines) + 1):
        head = "".join(lines[:k])
        assert index.end_of(k) == (len(head.encode()), len(head))


def plain_clusters(vectors, k, rounds):
    """Every distance to every centroid, in whole numbers of any size."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in vectors if v and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(near(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[i]) for x in zip(*groups[i])] if i in groups else c for i, c in enumerate(centroids)]
    found = [(i, near(v)[1], near(v)[0]) for i, v in kept]
    inertia = {}
    for _, c, d in found:
        inertia[c] = inertia.get(c, 0) + d
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, inertia[c], sum(inertia.values()), digest[c]) for i, c, d in found)


def test_clusters_equal_plain_distances(spark):
    rng = random.Random(3)
    vectors = [(i, [rng.gauss(i % 5, 0.4) for _ in range(8)]) for i in range(400)]
    vectors += [(1000 + i, vectors[7][1]) for i in range(200)] + [vectors[3], (2000, [1e5] * 8)]
    vectors += [(3000, None), (3001, []), (3002, [1.0] * 7), (3003, [None] * 8), (3004, [math.nan] * 8), (3005, [math.inf] * 8)]
    df = spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>").withColumn("cluster", F.lit("x"))
    got = clusters.cluster_vectors(df, size=8, clusters=6, leading=3)
    assert sorted(map(tuple, got.collect())) == plain_clusters(vectors, 6, 3)
    few = df.where("vec_id < 3 or vec_id >= 3000")
    assert sorted(map(tuple, clusters.cluster_vectors(few, size=8, clusters=6).collect())) == plain_clusters(vectors[:3], 6, 3)
    assert clusters.cluster_vectors(df.limit(0), size=8).count() == 0


def test_most_distances_are_ruled_out():
    rng = np.random.default_rng(0)
    centres = rng.normal(0, 60, (16, 64))
    vectors = np.floor(centres[rng.integers(0, 16, 2000)] + rng.normal(0, 10, (2000, 64))).astype(np.int64)
    real = vectors.astype(float)
    rotation = clusters.Rotation(len(real), real.sum(0), real.T @ real, 12)
    centroids = np.floor(centres).astype(np.int64)
    found, distance, tried = clusters.nearest(vectors, *rotation.split(real), centroids, rotation)
    every = ((vectors[:, None] - centroids) ** 2).sum(2)
    assert (found == every.argmin(1)).all() and (distance == every.min(1)).all()
    assert tried < 2 * len(vectors)


def test_patterns_hold_all_pieces_in_few_rows():
    wanted = np.zeros(10)
    wanted[[2, 3, 6]] = [40, 20, 40]
    patterns, uses = packing.plan_patterns(wanted)
    assert (patterns.T @ uses >= wanted - 1e-6).all() and (patterns @ np.arange(1, 11) <= 10).all()
    # 3 + 7 fills a row; 4 + 4 wastes a fifth
    assert uses.sum() == pytest.approx(50)


def test_best_pattern_equals_trying_all():
    rng = np.random.default_rng(4)
    for _ in range(20):
        worth = rng.random(9) * (rng.random(9) < 0.6)

        def most(room):
            return max([0.0, *(worth[s - 1] + most(room - s) for s in range(1, room + 1) if worth[s - 1] > 0)])

        value, pattern = packing.best_pattern(worth)
        assert value == pytest.approx(most(9)) == pytest.approx((pattern * worth).sum())
        assert (pattern * np.arange(1, 10)).sum() <= 9


def test_packed_rows_have_no_gaps_and_little_padding(spark):
    rng = random.Random(8)
    lengths = [min(4096, int(rng.lognormvariate(6, 1)) + 1) for _ in range(6000)] + [4096] * 5 + [300] * 2000
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "piece bigint, length bigint")
    rows = {}
    got = packing.pack(pieces, group_rows=4000).collect()
    assert sorted((r.piece, r.length) for r in got) == list(enumerate(lengths))
    for r in got:
        rows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in rows.values():
        end = 0
        for offset, n in sorted(places):
            assert offset == end
            end += n
        assert end <= 4096
    assert sum(lengths) / (4096 * len(rows)) > 0.99
    assert packing.pack(pieces.limit(0)).count() == 0
    with pytest.raises(ValueError):
        packing.pack(pieces.selectExpr("piece", "length + 4096 as length"))


def test_pieces_join_to_the_ids_of_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = jobs.vocabulary_file("word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    texts = [*ODD, prose(2, 5000), "It's\x01 <|endoftext|>é  ΑΣ ΣΑΣ.\tÉ　x", "Å <|ENDOFTEXT|>\x1c\x85ok!!'S", "don't\nSTOP 1234", "İÞẞ Kß\xa0x\xad½ ǅ ÀÉ\x7f a\u0301É!É", "".join(map(chr, range(1, 0x300)))]
    found = {}
    for r in packing.token_pieces(table(spark, texts), path, length=100).collect():
        found.setdefault(r.doc_id, []).append((r.start, r.ids, r.doc_tokens))
    for i, text in enumerate(texts):
        want = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        places = sorted(found[i])
        assert [s for s, _, _ in places] == list(range(0, len(want), 100)) and {n for _, _, n in places} == {len(want)}
        assert np.frombuffer(b"".join(ids for _, ids, _ in places), "<u4").tolist() == want

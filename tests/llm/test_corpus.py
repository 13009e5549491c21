"""Corpus operators against brute force, exact round trips and held-out labels.

All texts here are made up for the tests.
"""

import hashlib
import os
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerwatch.llm import boilerplate, bpe, decontaminate, exact_duplicates, jobs, language, near_duplicates, quality, revisits, token_counts, toxicity
from ledgerwatch.llm.bpe_batches import PieceEncoder
from ledgerwatch.llm.components import components
from ledgerwatch.llm.words import WordMemory

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sa", "vor", "ne", "qui", "da"]
ODD = [None, "", "   ", "one", "one two", "\n\t\n", "Ünïcödé ﬁ ①   x", "word " * 4000, "x" * 50_000, "a  b \n c", "7 8 9!"]
SCHEMA = "doc_id bigint, text string, lang string, rank int, score double, node int, name string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


def table(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "aa", 1, 0.5, 2, "n") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    base = [prose(i, 60 + 20 * i) for i in range(12)]
    near = [" ".join(["changed", *b.split()[1:]]) for b in base[:6]]
    return [*ODD, *base, *base[:4], *near, None, "", "one"]


def rows(df, *columns):
    return sorted(df.select(*columns).collect(), key=repr)


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block_bytes", [64, 16_384])
def test_exact_duplicates_equal_grouping(spark, texts, block_bytes):
    got = {r.doc_id: r for r in exact_duplicates.exact_duplicates(table(spark, texts), block_bytes=block_bytes).collect()}
    plain = [re.sub(r"[\x20\x09-\x0d]+", " ", t or "") for t in texts]
    assert len(got) == len(texts)
    for i, t in enumerate(plain):
        assert (got[i].keep_id, got[i].group_size) == (plain.index(t), plain.count(t))
        assert got[i].kept == (plain.index(t) == i)
        assert got[i].text_sha256 == hashlib.sha256(t.encode()).hexdigest()


def test_only_frequent_blocks_are_named_apart_without_ids(spark):
    docs = [(None, f"text {i}") for i in range(1500)] + [(7, f"other {i}") for i in range(1500)] + [(None, "frequent")] * 20 + [(7, "often")] * 20
    names = exact_duplicates.text_names(spark.createDataFrame(docs, "doc_id int, text string"))
    assert names.count() == len(docs) and names.select("level", "name").distinct().count() == 3002
    assert names.where("name < 0").count() == 40


def test_one_of_repeated_rows_stays(spark):
    docs = spark.createDataFrame([(1, "same text"), (1, "same text"), (None, "same text"), (None, "other")], "doc_id bigint, text string")
    got = exact_duplicates.exact_duplicates(docs)
    assert rows(got.where("kept"), "doc_id", "group_size") == [(1, 3), (None, 1)]
    assert got.count() == 4


@pytest.mark.parametrize("block", [3, 1_000])
def test_near_duplicates_equal_brute_force(spark, texts, block):
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(table(spark, texts), block=block).collect()}
    sets = [shingles(t) for t in texts]
    linked = [[j for j, b in enumerate(sets) if j != i and a and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    assert {i: r.n_links for i, r in got.items()} == {i: len(x) for i, x in enumerate(linked)}
    for i, found in enumerate(linked):
        assert all(got[i].class_id == got[j].class_id for j in found)
        assert got[i].class_id == min([i, *found])
        assert got[i].kept == (got[i].class_id == i)


def test_a_chain_of_candidates_is_compared_link_by_link(spark):
    n = 500
    chain = [(i, 0, 1, [i // 2, 10_000 + (i + 1) // 2]) for i in range(n)]
    alike = [(n + i, n, 1, [5, 20_000 + i % 2]) for i in range(30)]
    sets = spark.createDataFrame(chain + alike, "node bigint, component bigint, weight bigint, bands array<bigint>")
    groups = near_duplicates.comparison_groups(sets, bands=2, block=20).groupBy("band", "unit", "low", "high", "crossing").agg(
        F.collect_list("node").alias("nodes"), F.count_if("right_side").alias("right")
    )
    pairs = {True: 0, False: 0}
    for g in groups.collect():
        size = len(g.nodes)
        pairs[min(g.nodes) < n] += g.right * (size - g.right) if g.crossing else size * (size - 1) // 2
    assert pairs == {True: n - 1, False: 30 * 29 // 2}


@pytest.mark.parametrize("step", [2, 6, 12])
def test_overlapping_texts_are_linked_also_in_large_sets(spark, step):
    words = prose(5, 1000).split()
    texts = [" ".join(words[i : i + 100]) for i in range(0, 60 * step, step)]
    got = near_duplicates.near_duplicates(table(spark, texts), block=8).collect()
    sets = [shingles(t) for t in texts]
    linked = {i: sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for i, a in enumerate(sets)}
    found = {r.doc_id: r.n_links for r in got}
    assert all(found[i] <= linked[i] for i in linked)
    assert sum(found.values()) >= 0.98 * sum(linked.values())
    assert len({r.class_id for r in got}) == (1 if step < 12 else len(texts))


def test_banding_reaches_the_recall():
    bands, per_band = near_duplicates.banding(0.8, 0.99)
    assert 1 - (1 - 0.8**per_band) ** bands >= 0.99
    with pytest.raises(ValueError):
        near_duplicates.banding(0.01, 0.999, hashes=4)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 95)], "a bigint, b bigint")
    got = dict(components(edges).collect())
    assert got == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}


def test_contamination_equals_brute_force(spark, texts):
    items = [texts[12], prose(99, 30), texts[14], None, "", "one", prose(98, 200)]
    inside = [prose(50, 3000) + " " + items[1] + " " + prose(51, 2000), " ".join(items[6].split()[:150])]
    docs = [*texts, *inside, " ".join(items[6].split()[:180])]
    table_ = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    want = {(i, j) for i, d in enumerate(docs) for j, t in enumerate(items) if shingles(t) and len(shingles(t) & shingles(d)) >= 0.8 * len(shingles(t))}
    assert (len(docs) - 1, 6) in want and (len(docs) - 2, 6) not in want
    for pass_bytes in (10_000_000, 500):
        found = decontaminate.contaminated(table(spark, docs), table_, pass_bytes=pass_bytes)
        assert {(r.doc_id, r.item_id) for r in found.collect()} == want
    assert decontaminate.contaminated(table(spark, docs), table_.limit(0)).count() == 0


def test_short_items_are_found_in_long_documents(spark):
    """Made-up items of five to seven words, and one that repeats few words, each once in a long text."""
    items = [prose(1000 + i, 5 + i % 3) for i in range(300)] + ["ha ho " * 20]
    docs = [f"{prose(i, 60)} {item} {prose(5000 + i, 60)}" for i, item in enumerate(items)]
    found = decontaminate.contaminated(table(spark, docs), table(spark, items), item_id_column="doc_id")
    assert {(i, i) for i in range(len(items))} <= {(r.doc_id, r.item_id) for r in found.collect()}


@pytest.fixture(scope="module")
def encoder():
    with open(jobs.vocabulary_file("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return bpe.BytePairEncoder(bpe.read_ranks(file.read()))


def test_pieces_encode_as_plain_merging_does(encoder):
    rng = random.Random(5)
    pieces = [bytes(rng.choices(b"thenaigr \xc3\xa9\xe2", k=rng.randint(1, 40))) for _ in range(400)]
    for piece in pieces:
        want = [encoder.ranks[piece]] if piece in encoder.ranks else [encoder.ranks[p] for p in bpe.merge(piece, encoder.ranks)]
        assert encoder.encode(piece) == want
        assert bpe.decode(want, encoder.token_bytes) == piece
    together = PieceEncoder(encoder).encode(pieces)
    assert [list(bpe.unpack(x)) for x in together] == [encoder.encode(p) if p not in encoder.ranks else [encoder.ranks[q] for q in bpe.merge(p, encoder.ranks)] for p in pieces]
    assert PieceEncoder(encoder).encode([]) == []


def test_edits_give_the_encoding_of_the_new_text(encoder):
    rng = random.Random(6)
    text = bpe.PrefixEncoding(encoder, prose(7, 300).replace(" ", "").encode())
    for _ in range(30):
        start = rng.randrange(len(text.data))
        redone = text.replace(start, min(len(text.data), start + rng.randint(0, 9)), bytes(rng.choices(b"aeint", k=rng.randint(0, 9))))
        assert text.last == bpe.PrefixEncoding(encoder, text.data).last
        assert redone <= len(text.data) - start
    text.append(b"ing")
    assert text.ids() == bpe.PrefixEncoding(encoder, text.data).ids()


def test_encoding_equals_the_library(spark, texts):
    tiktoken = pytest.importorskip("tiktoken")
    path = jobs.vocabulary_file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        own = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(file.read()), special_tokens={})
    for r in bpe.decode_texts(bpe.encode_texts(table(spark, texts), path), path).collect():
        assert list(bpe.unpack(bytes(r.ids))) == own.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.decoded).decode() == (texts[r.doc_id] or "")
    apart, at_once = bpe.decode_texts(bpe.encode_texts(table(spark, texts), path), path), bpe.encode_texts(table(spark, texts), path, decoded=True)
    assert rows(apart, "*") == rows(at_once, "*")


def test_token_counts_equal_the_library(spark, texts):
    path = jobs.vocabulary_file("piece_bpe_32k.model")
    model = token_counts.sentencepiece.SentencePieceProcessor(model_file=path)
    more = [*texts, " lead", "trail ", "trail  ", "a▁b ▁ c", "<s> </s>"]
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(table(spark, more), path).collect()}
    assert got == {i: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in enumerate(more)}


def test_language_of_held_out_texts(spark):
    """Two made-up languages with different syllables, a third script to reject."""
    def say(seed, sounds):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(sounds, k=rng.randint(1, 3))) for _ in range(40))

    one, two = ["ka", "lo", "mi", "ren"], ["zhu", "phe", "xo", "wyr"]
    known = [(i, say(i, one if i % 2 else two), "one" if i % 2 else "two") for i in range(80)] + [(99, "lost", None), (98, None, "one")]
    models = language.train_language_models(spark.createDataFrame(known, "doc_id int, text string, lang string"))
    new = [say(200, one), say(201, two), "", None, "123 !", "эюя жщъ " * 30, "ka lo mi"]
    got = [tuple(r) for r in language.identify_languages(table(spark, new), models).orderBy("doc_id").select("lang_pred", "rejected").collect()]
    assert got[:5] == [("one", False), ("two", False), ("und", True), ("und", True), ("und", True)]
    assert got[5][1] and got[6] == ("one", False)


def test_language_models_keep_every_gram_in_any_number_of_parts(spark):
    """A small made-up language beside a large one, with models cut into many parts."""
    docs = spark.createDataFrame([(prose(i, 300), "large") for i in range(40)] + [("zhu phe xo wyr gim", "small")], "text string, lang string")
    whole, cut = language.train_language_models(docs), language.train_language_models(docs, part_numbers=400)
    assert len(whole.parts) == 1 and len(cut.parts) > 3
    new = [prose(99, 50), "wyr phe zhu", "", None, "эюя жщъ", "gim " * 300]
    (entropy, lengths), (expected, expected_lengths) = cut.measure(new), whole.measure(new)
    assert list(lengths) == list(expected_lengths) and entropy == pytest.approx(expected, rel=1e-5)
    assert list(cut.predict(new)["lang_pred"]) == ["large", "small", "und", "und", *whole.predict(new)["lang_pred"][4:]]


def test_new_texts_of_rare_languages_are_not_rejected(spark):
    """Made-up languages: a frequent one, a rare one with many copies of one text, and one with a single text."""
    def say(language, seed, n=120):
        sounds = random.Random(language)
        words = ["".join(sounds.choices("bcdfghjklmnprstvz", k=1) + sounds.choices("aeiouy", k=1) + sounds.choices("lmnrst", k=1)) for _ in range(300)]
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(words, k=rng.randint(1, 3))) for _ in range(n))

    docs = [(prose(i, 60), "frequent") for i in range(300)] + [(say(1, i), "rare") for i in range(8)] + [(say(1, 0), "rare")] * 200
    docs.append((say(2, 0).translate(str.maketrans("aeiouy", "áéíóúý")), "single"))
    models = language.train_language_models(spark.createDataFrame(docs, "text string, lang string"))
    found = models.predict([say(1, i) for i in range(100, 120)])
    assert set(found["lang_pred"]) == {"rare"} and not found["rejected"].any()
    single = models.predict([docs[-1][0], say(2, 1).translate(str.maketrans("aeiouy", "áéíóúý"))])
    assert set(single["lang_pred"]) == {"single"} and not single["rejected"].any()
    assert models.predict(["эюя жщъ " * 30, "漢字仮名 " * 30])["rejected"].all()


def test_character_probabilities_sum_to_one():
    import numpy as np

    gram, count = np.unique(language.grams(language.characters("abra cadabra abba baobab")), return_counts=True)
    model = language.LanguageModels(["x"], np.zeros(len(gram), int), gram, count)
    letters = np.unique(gram & np.uint64(0xFFFF))
    unseen = 65536 - len(letters)
    for context in ("\0 ab", "abra", "zzzz"):
        head = np.uint64(sum(ord(c) << 16 * (3 - i) for i, c in enumerate(context[1:])))
        total = np.exp(model.log_probabilities(head | letters)).sum() + unseen * np.exp(model.log_probabilities(np.array([head | np.uint64(0xFFF0)])))[0, 0]
        assert total == pytest.approx(1, abs=1e-3)


def test_quality_on_held_out_labels(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    scores = jobs.document_quality(spark, folder)
    judged = scores.where("held_out").join(jobs.table(spark, folder, "labels"), "doc_id")
    assert judged.select(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.93
    assert scores.count() == jobs.table(spark, folder, "documents").count()


def test_quality_of_odd_tables(spark, texts):
    docs = table(spark, texts)
    labels = spark.createDataFrame([(1, None), (2, 1)], "doc_id bigint, quality int")
    got = quality.text_quality(docs, labels, F.lit(True)).collect()
    assert len(got) == len(texts) and all(0 <= r.score <= 1 for r in got)


def test_toxicity_from_positive_and_unlabelled(spark):
    """Harmless placeholder words stand for insults."""
    rude = ["grumblefoot", "snarkwit"]
    docs = [prose(i, 50) + (" " + rude[i % 2] if i % 4 == 0 else "") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id bigint, toxic int")
    frame = table(spark, [*docs, None, ""])
    model = toxicity.fit_toxicity(frame, labels, F.col("doc_id") < 200)
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(frame, model).collect()}
    assert min(got[i] for i in range(200, 400, 4)) > max(got[i] for i in range(201, 400, 4))
    assert got[400] == got[401] < 0.3
    nothing = toxicity.fit_toxicity(frame, labels.limit(0), F.lit(True))
    assert 0 <= nothing.score("word") < 0.3


def test_boilerplate_goes_and_articles_stay(spark):
    page = "<html><nav><ul><li>Home</li><li>About &amp; more</li></ul></nav><p>article {}</p><!-- x --><script>var a='<p>';</script></html>"
    pages = [(i, f"https://www.site.example/{i}", page.format(i)) for i in range(8)]
    pages += [(8, "https://other.example/", page.format(0)), (9, None, page.format(1)), (10, "https://site.example", None), (0, *pages[0][1:])]
    got = boilerplate.drop_boilerplate(spark.createDataFrame(pages, "page_id int, url string, html string"))
    out = {r.page_id: r for r in got.collect()}
    assert got.count() == len(pages)
    assert all(out[i].text == f"article {i}" and out[i].n_dropped == 2 for i in range(8))
    assert out[8].text == "Home\nAbout & more\narticle 0" and out[9].n_dropped == 0
    assert (out[10].text, out[10].n_lines) == ("", 0)


def test_revisits_equal_a_plain_search(spark):
    rng = random.Random(3)
    urls = ["http://www.a.example/x/?b=2&a=1#top", "https://a.example/x?a=1&b=2&utm_source=q", "http://b.example", None]
    captures = []
    for i in range(300):
        status = rng.choice([200, 304, 304, 404])
        headers = rng.choice([{"ETag": rng.choice(['"1"', 'W/"1"', '"2"']), "Content-Type": str(i), "X": str(i)}, {"Last-Modified": "monday"}, {}, None])
        captures.append((i, rng.choice(urls), None if i % 50 == 0 else 1_767_225_600 + rng.randrange(0, 40_000, 50), status, headers))
    frame = spark.createDataFrame(captures, "record_id int, url string, t bigint, status int, headers map<string,string>")
    got = {r.record_id: r for r in revisits.resolve_revisits(frame.withColumn("captured_at", F.timestamp_seconds("t"))).collect()}
    page = {urls[0]: 0, urls[1]: 0, urls[2]: 1, None: None}
    assert set(got) == {c[0] for c in captures if c[3] == 304}
    for i, url, t, status, headers in captures:
        if status != 304:
            continue
        earlier = [c for c in captures if c[3] == 200 and t and c[2] and c[2] < t and page[url] is not None and page[c[1]] == page[url]]
        if not earlier:
            assert (got[i].outcome, got[i].refers_to) == ("no_response", None)
            continue
        last = max(earlier, key=lambda c: (c[2], c[0]))
        new, old = ({k.lower(): v.removeprefix("W/") for k, v in (h or {}).items()} for h in (headers, last[4]))
        key = "etag" if "etag" in new else "last-modified"
        same = key in new and new[key] == old.get(key)
        assert got[i].refers_to == (last[0] if same else None)
        if same and "x" in new:
            assert got[i].headers["x"] == str(i) and got[i].headers["content-type"] == str(last[0])


def test_empty_tables(spark):
    none = table(spark, ["x"]).limit(0)
    ranks, model = jobs.vocabulary_file("byte_bpe_multi_50k.tiktoken"), jobs.vocabulary_file("piece_bpe_32k.model")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    results = [
        exact_duplicates.exact_duplicates(none), near_duplicates.near_duplicates(none), bpe.decode_texts(bpe.encode_texts(none, ranks), ranks),
        token_counts.count_tokens(none, model), language.identify_languages(none, language.train_language_models(none)),
        quality.text_quality(none, labels, F.lit(True)), toxicity.score_toxicity(none, toxicity.fit_toxicity(none, labels, F.lit(True))),
        decontaminate.contaminated(none, table(spark, ["a b c d e f"]), item_id_column="doc_id"),
        boilerplate.drop_boilerplate(spark.createDataFrame([], "page_id int, url string, html string")),
        revisits.resolve_revisits(spark.createDataFrame([], "record_id int, url string, captured_at timestamp, status int, headers map<string,string>")),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_words_that_stay_in_use_are_remembered():
    asked = []

    def learn(words):
        asked.extend(words)
        return map(len, words)

    memory = WordMemory(learn, most=3)
    for word in ["a", "bb", "ccc", "dddd", "eeeee", "ffffff"]:
        found = memory.values({"often", word})
        assert (found["often"], found[word]) == (5, len(word))
    assert asked.count("often") == 1 and len(memory.newer) + len(memory.older) <= 8


def test_long_texts_are_cut_into_the_same_grams(monkeypatch):
    text = prose(3, 400)
    whole = language.grams(language.characters(text))
    monkeypatch.setattr(language, "SLICE_CHARS", 37)
    assert [g for gram, _ in language._pieces([None, text, ""]) for g in gram] == list(whole)


def test_large_languages_are_fitted_on_part_of_their_texts(spark):
    docs = spark.createDataFrame([(str(i), "large") for i in range(4000)] + [("x", "small")] * 90, "text string, lang string")
    kept = {r["lang"]: r["count"] for r in language._fitted_rows(docs, 100).groupBy("lang").count().collect()}
    assert kept["small"] == 90 and 60 < kept["large"] < 150

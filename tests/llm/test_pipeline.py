"""The corpus pipeline on small tables with odd rows. All texts are made up for the test."""

import pytest

import corpus_pipeline
from tests.llm.test_corpus import ODD, prose


@pytest.fixture()
def folder(spark, scratch):
    base = [prose(i, 120) for i in range(20)]
    texts = [*base, base[3], " ".join(["changed", *base[4].split()[1:]]), base[5] + " " + prose(70, 40), *ODD]
    docs = [(i, t, "aa", "site", len(t or "")) for i, t in enumerate(texts)]
    docs += [docs[0], (None, base[6], None, None, None), (7, prose(80, 100), "aa", "site", 1)]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(0, prose(70, 40)), (1, None)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_decisions_take_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", "1.5 as score", "false as rejected", "'x' as lang_pred", "doc_id as ids")
    columns, seen = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        assert docs.dtypes == columns
        seen[name] = sorted(r.doc_id if r.doc_id is not None else -1 for r in docs.select("doc_id").collect())
    assert set(range(20)) <= set(seen["known_language"]) and not {23, 24, 25} & set(seen["known_language"])
    assert 20 not in seen["distinct_texts"] and seen["distinct_texts"].count(0) == 1 and seen["distinct_texts"].count(7) == 2
    assert 21 not in seen["dissimilar_texts"] and 22 in seen["dissimilar_texts"]
    assert 22 not in seen["without_benchmark"] and set(range(20)) - {6} <= set(seen["without_benchmark"])


def test_run_returns_token_ids(spark, folder):
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == ["doc_id", "n_tokens", "ids", "decoded_sha256"]
    assert out.where("n_tokens * 4 != octet_length(ids)").count() == 0 < out.count()

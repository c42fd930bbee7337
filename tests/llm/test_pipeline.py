"""The corpus pipeline and its stages on a small corpus made up for the tests."""

import os
import random

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES, drop_exact_copies, drop_near_copies, pack, redact_secrets

WORDS = "river stone garden quiet morning letter window silver paper harbour lantern winter summer velvet copper".split()


def _text(seed, words=60):
    rng = random.Random(seed)
    return " ".join(rng.choices(WORDS, k=words))


@pytest.fixture(scope="module")
def corpus():
    changed = _text(0).split(" ")
    changed[30] = "changed"
    return [
        (0, _text(0)), (1, _text(0).replace(" ", "\n")), (2, " ".join(changed)), (3, _text(3)),
        (4, f"{_text(4)} password: Zq8vLm2xTr9k {_text(5)}"),  # made-up credential
        (5, None), (6, ""), (6, ""), (7, _text(7)), (7, _text(7)),
    ]


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), 1) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, row int")


def test_each_stage_keeps_clean_documents_and_columns(spark, corpus):
    docs = _docs(spark, corpus)
    once = drop_exact_copies(spark, docs, "")
    assert sorted(r["doc_id"] for r in once.collect()) == [0, 2, 3, 4, 5, 7]
    apart = drop_near_copies(spark, once, "")
    assert sorted(r["doc_id"] for r in apart.collect()) == [0, 3, 4, 5, 7]
    clean = redact_secrets(spark, apart, "")
    texts = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert "Zq8vLm2xTr9k" not in texts[4] and texts[4].endswith(_text(5)) and texts[3] == _text(3)
    assert all(r["text"] is None or r["n_chars"] == len(r["text"]) for r in clean.collect())
    assert once.columns == apart.columns == clean.columns == docs.columns
    pieces = pack(spark, clean, "").collect()
    assert {r["doc_id"] for r in pieces} == {0, 3, 4, 5, 7}
    assert redact_secrets(spark, docs.drop("n_chars"), "").count() == len(corpus)


def test_stages_of_an_empty_corpus(spark):
    docs = _docs(spark, []).drop("row")
    for _, stage in STAGES:
        docs_out = stage(spark, docs, "")
        assert docs_out.collect() == []


def test_whole_pipeline(spark, tmp_path, corpus):
    rows = [(i, t) for i, t in corpus if t] + [(100 + i, _text(100 + i)) for i in range(40)]
    _docs(spark, rows).drop("row").write.parquet(os.path.join(tmp_path, "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in pieces} == {0, 3, 4, 7, *range(100, 140)}

"""Prepare a corpus for training: from raw documents to packed token sequences.

Each stage takes all documents that the one before kept. The first four return documents with their original columns;
the last returns the pieces that fill the sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.copies import exact_copies
from cadence.llm.language import detect_languages, train_language_model
from cadence.llm.near_copies import near_copies
from cadence.llm.packing import packed_pieces
from cadence.llm.queries import tokenizer_file
from cadence.llm.secrets import redact
from cadence.llm.stored import stored
from cadence.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """`docs` without those whose `doc_id` is in `dropped`; documents without an id stay."""
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters and those that resemble no language of the labelled ones.

    If no document is labelled, only those without letters are dropped.
    """
    found = detect_languages(docs, train_language_model(docs))
    return _without(docs, found.where("not fits"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the longest original of each group of equal texts."""
    groups = stored(exact_copies(docs), "pipeline-copies")
    kept = _without(docs, groups.where("not kept").join(groups.where("kept").select("doc_id"), "doc_id", "left_anti"))
    # Rows that repeat a kept document's id as well as its text are still there.
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return _without(kept, repeated).unionByName(once.select(*docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group connected by similar texts."""
    return _without(docs, near_copies(docs).where("doc_id != component_id"))


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    clean = redact(docs)
    if "n_chars" in docs.columns:  # the texts' lengths have changed
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Fill training sequences with the documents' tokens."""
    return packed_pieces(docs, tokenizer_file("word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of an input folder; each stage's result is written before the next begins."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"pipeline-{name.replace(' ', '-')}")
    return docs

"""The text operators applied to whole tables of an input folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.alignment import aligned_tokens
from cadence.llm.byte_pairs import decode_ids, encode_texts
from cadence.llm.copies import exact_copies
from cadence.llm.language import detect_languages, train_language_model
from cadence.llm.near_copies import near_copies
from cadence.llm.neighbours import nearest_neighbours
from cadence.llm.packing import packed_pieces
from cadence.llm.personal_data import ALWAYS, personal_data, span_list
from cadence.llm.quality import quality_scores
from cadence.llm.secrets import BASE, secret_spans
from cadence.llm.secrets import span_list as secret_list
from cadence.llm.toxicity import toxicity_scores, train_toxicity_model
from cadence.llm.whitening import whitened_embeddings
from cadence.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat another's text, and which one of each group stays."""
    return exact_copies(read_table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in training sequences: one row per piece, with a checksum of its token ids."""
    pieces = packed_pieces(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind and the places of all spans."""
    found = personal_data(read_table(spark, root, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(k).eqNullSafe)).cast("long").alias(f"n_{k}") for k in ALWAYS]
    base = F.filter("spans", lambda s: s["kind"].isin(*ALWAYS))
    return found.select(
        "doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans")
    )


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level BPE ids of every document and the text they decode to, as digests."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    coded = decode_ids(encode_texts(read_table(spark, root, "documents"), ranks), ranks)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _fold(folds: int) -> Column:
    """Which of `folds` equal parts a document is in, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; labels of one fold of three are held out."""
    labels = read_table(spark, root, "labels").where(_fold(3) != 1)
    scores = quality_scores(read_table(spark, root, "documents"), labels)
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; one fold of five is held out from training."""
    docs = read_table(spark, root, "documents")
    found = detect_languages(docs, train_language_model(docs.where(_fold(5) != 0)))
    return found.select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by kind and the places of all spans."""
    found = secret_spans(read_table(spark, root, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(k).eqNullSafe)).cast("long").alias(f"n_{k}") for k in BASE]
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    return found.select(
        "doc_id", *counts, F.sha2(secret_list(base), 256).alias("base_sha256"), secret_list(F.col("spans")).alias("spans")
    )


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, searched among all."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors)


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Documents connected by near-duplicate texts: the size of each one's shingle set and its component."""
    return near_copies(read_table(spark, root, "documents"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the 16 leading components of all distinct ones, scaled to unit variance."""
    found = whitened_embeddings(read_table(spark, root, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level and a sentence-piece tokenizer agree on every document."""
    tokenizers = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return aligned_tokens(read_table(spark, root, "documents"), *tokenizers)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; labels of one fold of four are held out."""
    docs = read_table(spark, root, "documents")
    scores = toxicity_scores(docs, train_toxicity_model(docs, read_table(spark, root, "labels").where(_fold(4) != 2)))
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))

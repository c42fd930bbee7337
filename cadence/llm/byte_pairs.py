"""Byte-level BPE over whole texts, with long texts encoded in parallel.

A long text is read as overlapping chunks. Each chunk is split into pre-tokens on its own; where two neighbours agree on
a pre-token boundary inside their overlap, everything after it is the same for both, so the text can be cut there. The
pieces between cuts are encoded in parallel and their ids joined. Decoding joins the bytes of all ids.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.stored import stored

# How the rank files' vocabulary splits text: contractions, letters, numbers, other characters, blanks.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512
LOOKAHEAD = 3  # a boundary so near the end of a chunk may depend on text after it


@lru_cache(maxsize=2)
def encoding(ranks_path: str, pattern: str):
    """The tokenizer of a rank file, loaded once per worker."""
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def _pre_token_starts(text: str, pattern: str) -> np.ndarray:
    import regex

    spelled_out = pattern.replace(r"\S", r"\P{White_Space}").replace(r"\s", r"\p{White_Space}")
    return np.fromiter((m.start() for m in regex.finditer(spelled_out, text)), np.int64)


def _cut_long_texts(texts: DataFrame, pattern: str, chunk: int, overlap: int) -> tuple[DataFrame, DataFrame]:
    """Pieces of texts that end at pre-token boundaries, and the texts some of whose chunks agree on none."""
    chunks = texts.select("row", "doc_id", F.length("text").alias("chars"), "text").withColumn(
        "begin", F.explode(F.sequence(F.lit(0), F.col("chars") - 1, F.lit(chunk)))
    )
    chunks = chunks.withColumn("text", F.substr("text", F.col("begin") + 1, F.lit(chunk + overlap)))

    def boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads, tails = [], []
            for begin, text in zip(batch.column("begin").to_pylist(), batch.column("text").to_pylist(), strict=True):
                starts = _pre_token_starts(text, pattern)
                heads.append(starts[starts < overlap - LOOKAHEAD] + begin)
                tails.append(starts[(starts >= chunk) & (starts < len(text) - LOOKAHEAD)] + begin)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(heads, pa.list_(pa.int64())),
                                              pa.array(tails, pa.list_(pa.int64()))],
                                             names=[*batch.schema.names, "heads", "tails"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in chunks.schema)
    spread = chunks.repartition("row", "begin")
    split = spread.mapInArrow(boundaries, f"{schema}, heads array<long>, tails array<long>")
    order = Window.partitionBy("row").orderBy("begin")
    agreed = F.array_min(F.array_intersect("heads", F.lag("tails").over(order)))
    cut = split.withColumn("cut", F.when(F.col("begin") == 0, F.lit(0)).otherwise(agreed))
    cut = cut.withColumn("next", F.coalesce(F.lead("cut").over(order), F.when(F.lead("begin").over(order).isNull(), F.col("chars"))))
    whole = F.min(F.col("cut").isNotNull()).over(Window.partitionBy("row"))
    cut = stored(cut.withColumn("whole", whole).drop("heads", "tails"), "byte-pairs-pieces")
    piece = F.substr("text", (F.col("cut") - F.col("begin") + 1).cast("int"), (F.col("next") - F.col("cut")).cast("int"))
    left = cut.where("not whole").select("row").distinct()
    return cut.where("whole").select("row", "doc_id", "begin", piece.alias("text")), texts.join(left, "row", "left_semi")


def _encoded(texts: DataFrame, ranks_path: str, pattern: str) -> DataFrame:
    """`texts` with `ids` (little-endian unsigned 32-bit) in place of `text`."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoding(ranks_path, pattern)
        for batch in batches:
            ids = [np.array(tokens.encode_ordinary(t), "<u4").tobytes() for t in batch.column("text").to_pylist()]
            keep = [c for name, c in zip(batch.schema.names, batch.columns, strict=True) if name != "text"]
            yield pa.RecordBatch.from_arrays([*keep, pa.array(ids, pa.binary())], names=[*names, "ids"])

    names = [c for c in texts.columns if c != "text"]
    schema = ", ".join(f"{n} {texts.schema[n].dataType.simpleString()}" for n in names)
    return texts.select(*names, "text").mapInArrow(encode, f"{schema}, ids binary")


def encode_texts(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """The token ids of every whole text: `doc_id` and `ids`, a binary of little-endian unsigned 32-bit integers.

    Takes `doc_id` and `text`; returns one row per input row. A null or empty text has no ids. Texts longer than
    `chunk_chars` are cut where chunks agree; a text with chunks that agree nowhere (one word longer than the overlap,
    say) is tried again with chunks and overlaps four times as long, until one chunk holds it.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    short = _encoded(texts.where(F.length("text") <= chunk_chars), ranks_path, pattern)
    left = stored(texts.where(F.length("text") > chunk_chars).withColumn("row", F.monotonically_increasing_id()), "byte-pairs-long")
    pieces: DataFrame | None = None
    while not left.isEmpty():
        cut, left = _cut_long_texts(left, pattern, chunk_chars, overlap_chars)
        pieces = cut if pieces is None else pieces.unionByName(cut)
        chunk_chars, overlap_chars = chunk_chars * 4, overlap_chars * 4
    if pieces is None:
        return short
    parts = _encoded(pieces.repartition("row", "begin"), ranks_path, pattern)
    joined = parts.groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(F.struct("begin", "ids"))).alias("parts"))
    ids = F.unhex(F.array_join(F.transform("parts", lambda p: F.hex(p["ids"])), ""))
    return short.unionByName(joined.select("doc_id", ids.alias("ids")))


def decode_ids(encoded: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """`encoded` with the bytes of each row's ids as a further column `decoded`; null ids decode to no bytes."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoding(ranks_path, pattern)
        for batch in batches:
            texts = [tokens.decode_bytes(np.frombuffer(i or b"", "<u4").tolist()) for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             names=[*batch.schema.names, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{schema}, decoded binary")

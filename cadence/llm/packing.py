"""Packing: all token ids in one long line, cut into sequences of equal length.

The first pass encodes the texts and counts the ids of each partition. A running sum over these totals tells where each
partition, and so each document, begins in the line. The second pass cuts documents wherever a sequence ends and
records every piece, so only the last sequence needs padding.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.batches import use_small_batches
from cadence.llm.stored import stored

SEQUENCE_TOKENS = 4096
END_ID = 2
SLICE_BYTES = 4_000_000  # text encoded at once
CACHED_WORDS = 300_000
CACHED_PIECES = 600_000
CALL_WORDS = 10_000  # the tokenizer's own results take much more room than the ids

# Words of printable ASCII and Latin-1 letters need no normalising but lower case. This is how the vocabulary splits them.
LATIN_WORD = "^[!-~À-ÖØ-öø-ÿ]+$"
LATIN_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+|\n")


def _byte_letters() -> dict[int, int]:
    """The character that stands for each byte in the vocabulary: itself if visible, else the next one from 256 on."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    return {b: 256 + i for i, b in enumerate(hidden)}


BYTE_LETTERS = _byte_letters()


def _picked(flat: np.ndarray, ends: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs `which` of `flat`, whose runs end at `ends`, in a row; and where each of them ends there."""
    sizes = np.diff(ends, prepend=0)[which]
    ends_there = np.cumsum(sizes)
    return flat[np.repeat(ends[which] - ends_there, sizes) + np.arange(sizes.sum())], ends_there


def _joined(runs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(runs), "<u4"), np.cumsum(np.fromiter(map(len, runs), np.int64, len(runs))) // 4


class WordEncoder:
    """Token ids of texts whose vocabulary never joins characters across a space or line break.

    Every distinct word of a slice of text is encoded once. Plain Latin words are split into pieces all at once, and new
    pieces go straight to the tokenizer's merge table; other words go through the tokenizer itself. Recent pieces and
    other words are remembered.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {"\n": b""}  # ends a word

    def piece(self, piece: str) -> bytes:
        if not piece.isascii():  # visible ASCII stands for itself
            piece = piece.encode().decode("latin-1").translate(BYTE_LETTERS)
        return b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(piece)])

    def plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words that match :data:`LATIN_WORD` in a row, and where each word ends."""
        lines = pc.binary_join(pa.LargeListArray.from_arrays([0, len(words)], words), "\n")[0].as_py() + "\n"
        pieces = LATIN_PIECES.findall(lines.lower()) if len(words) else []
        runs = list(map(self.pieces.get, pieces))
        new = {p for p, run in zip(pieces, runs, strict=True) if run is None}
        if new:
            if len(self.pieces) + len(new) > CACHED_PIECES:
                self.pieces, new = {"\n": b""}, set(pieces) - {"\n"}
            self.pieces.update((p, self.piece(p)) for p in new)
            runs = list(map(self.pieces.__getitem__, pieces))
        ids, ends = _joined(runs)
        return ids, ends[np.diff(ends, prepend=0) == 0]  # only the end of a word has no ids

    def others(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for any words."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known, new = {}, words
        for first in range(0, len(new), CALL_WORDS):
            part = new[first : first + CALL_WORDS]
            found = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self.known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(part, found, strict=True))
        return _joined([self.known[w] for w in words])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        lists = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = lists.flatten().dictionary_encode()
        latin = pc.match_substring_regex(words.dictionary, LATIN_WORD)
        plain, plain_ends = self.plain(words.dictionary.filter(latin))
        others, other_ends = self.others(words.dictionary.filter(pc.invert(latin)).to_pylist())
        # Plain words come first in the row of distinct words.
        latin = latin.to_numpy(zero_copy_only=False)
        place = np.where(latin, np.cumsum(latin) - 1, len(plain_ends) + np.cumsum(~latin) - 1)
        ids, ends = _picked(
            np.concatenate([plain, others]), np.concatenate([plain_ends, len(plain) + other_ends]),
            place[words.indices.to_numpy(zero_copy_only=False)],
        )
        per_text = np.diff(np.concatenate([[0], ends])[np.cumsum(np.concatenate([[0], pc.list_value_length(lists)]))])
        return ids, per_text


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    first, sizes = 0, np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    while first < len(texts):
        before = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, "right")))
        yield texts.slice(first, last - first)
        first = last


def token_ids(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Each document's ids with `end_id` at the end: `doc_id`, `ids` (little-endian unsigned 32-bit), `doc_tokens`,
    and where they begin among those of their partition (`part`, `part_start`)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = word_encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        for batch in batches:
            done = 0
            for texts in _slices(batch.column("text")):
                ids, counts = encoder.encode(texts)
                ends = np.cumsum(counts + 1)
                line = np.full(int(ends[-1]), end_id, "<u4")
                line[np.arange(len(ids)) + np.repeat(np.arange(len(counts)), counts)] = ids
                offsets = np.concatenate([[0], ends])
                binary = pa.Array.from_buffers(
                    pa.large_binary(), len(texts), [None, pa.py_buffer(offsets * 4), pa.py_buffer(line)]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(done, len(texts)), binary.cast(pa.binary()),
                        pa.array(counts + 1), pa.array(np.full(len(texts), part)), pa.array(start + offsets[:-1]),
                    ],
                    names=["doc_id", "ids", "doc_tokens", "part", "part_start"],
                )
                start, done = start + int(ends[-1]), done + len(texts)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(encode, f"doc_id {id_type}, ids binary, doc_tokens long, part long, part_start long")


def packed_pieces(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of documents that fill sequences of `sequence_tokens` ids.

    Takes `doc_id` and `text`; returns one row per piece: `doc_id`, `start` (the document's ids before it), `length`,
    `ids`, `doc_tokens`, `sequence_id` and `offset` (place in the sequence). A null or empty text is one end id. Rows
    that repeat are packed as often as they occur.
    """
    use_small_batches(docs.sparkSession)
    line = stored(token_ids(docs, tokenizer_path), "packing-ids")
    totals = line.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    # One row for each task of the first pass: small enough to number in one task and to send to all.
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    begins = totals.select("part", F.coalesce(before, F.lit(0)).alias("part_begin"))
    placed = line.join(F.broadcast(begins), "part").withColumn("at", F.col("part_begin") + F.col("part_start"))
    size = F.lit(sequence_tokens)
    last = F.floor((F.col("at") + F.col("doc_tokens") - 1) / size)
    cut = placed.withColumn("sequence_id", F.explode(F.sequence(F.floor(F.col("at") / size), last)))
    start = F.greatest(F.col("sequence_id") * size - F.col("at"), F.lit(0))
    cut = cut.withColumn("start", start).withColumn("offset", F.col("at") + F.col("start") - F.col("sequence_id") * size)
    cut = cut.withColumn("length", F.least(F.col("doc_tokens") - F.col("start"), size - F.col("offset")))
    piece = F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int"))
    return cut.select("doc_id", "start", "length", piece.alias("ids"), "doc_tokens", "sequence_id", "offset")

"""How two tokenizers cut the same text, and which of their tokens belong together.

Equal texts are gathered first, so each distinct text is encoded and aligned once, however often it occurs. Where a token of
both tokenizers ends at the same byte, the two are linked; the links' counts over the whole corpus, copies included, tell which
partner of a token is its usual one.

Two tokens that end at the same byte spell the same text from there backwards, so one of them is an ending of the other. The
two vocabularies alone thus tell which pairs can be linked at all. That is a short list of fixed length, and the counts of all
pairs fit into one array, whatever the corpus.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.byte_pairs import SPLIT_PATTERN
from cadence.llm.packing import BYTE_LETTERS
from cadence.llm.stored import stored

SLICE_TEXTS = 64  # encoded at once, as lists of ids take much more room than arrays


class TwoTokenizers:
    """A byte-level BPE vocabulary (A) and a sentence-piece model (B), with the bytes of every token.

    A's ids must be in the order of its merges, as usual. They then serve as ranks for a faster encoder of the same ids.
    """

    def __init__(self, bytes_path: str, pieces_path: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        vocabulary = Tokenizer.from_file(bytes_path)
        value = {chr(letter): byte for byte, letter in {**{b: b for b in range(256)}, **BYTE_LETTERS}.items()}
        special = vocabulary.get_added_tokens_decoder()  # their strings in a text are ordinary text
        ranks = {bytes(value[c] for c in t): i for t, i in vocabulary.get_vocab().items() if i not in special}
        self.a = Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.b = SentencePieceProcessor(model_file=pieces_path)
        self.bytes_b = []
        for i in range(self.b.get_piece_size()):
            piece = self.b.id_to_piece(i)
            self.bytes_b.append(bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode())
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in side]) for side in (self.bytes_a, self.bytes_b))

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of both for each text, with a blank in front; none where a tokenizer changes the text."""
        for text, b in zip(texts, self.b.encode(texts, num_threads=1), strict=True):
            # A holds every single byte, so it never changes a text.
            if text and b"".join([self.bytes_b[i] for i in b]) == (" " + text).encode():
                yield self.a.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64), np.array(b, np.int64)
            else:
                yield np.zeros(0, np.int64), np.zeros(0, np.int64)


@lru_cache(maxsize=1)
def two_tokenizers(bytes_path: str, pieces_path: str) -> TwoTokenizers:
    return TwoTokenizers(bytes_path, pieces_path)


def possible_pairs(tokens: TwoTokenizers) -> np.ndarray:
    """All pairs of ids (A * 2^32 + B, rising) where one token is an ending of the other."""
    spelled = [defaultdict(list), defaultdict(list)]
    for side, of in zip((tokens.bytes_a, tokens.bytes_b), spelled, strict=True):
        for i, token in enumerate(side):
            of[token].append(i)
    pairs = set()
    for a, token in enumerate(tokens.bytes_a):
        pairs.update(a << 32 | b for k in range(len(token)) for b in spelled[1].get(token[k:], ()))
    for b, token in enumerate(tokens.bytes_b):
        pairs.update(a << 32 | b for k in range(len(token)) for a in spelled[0].get(token[k:], ()))
    return np.array(sorted(pairs), np.int64)


def _decimals(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The digits of all numbers below `size`, each with room for a separator, and which of these places are used."""
    width = len(str(size - 1))
    numbers, powers = np.arange(size)[:, None], 10 ** np.arange(width - 1, -1, -1)
    used = np.ones((size, width + 1), bool)
    used[:, : width - 1] = numbers >= powers[:-1]
    return np.concatenate([numbers // powers % 10 + 48, np.zeros_like(numbers)], 1).astype(np.uint8), used


_DIGITS, _USED = _decimals(1 << 18)  # larger than any vocabulary in use


def align(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups of two rows of ids whose tokens end at the given bytes; both rows end at the same byte.

    Returns the places in `a` and in `b` of the tokens that end a group, the groups as text (`a1,a2|b1;a3|b2,b3;`), and where in
    that text each group ends.
    """
    met = np.zeros(int(ends_a[-1]) + 1, np.int8)
    met[ends_a] = 1
    met[ends_b] += 1
    shared_a, shared_b = met[ends_a] == 2, met[ends_b] == 2
    at_a, at_b = np.flatnonzero(shared_a), np.flatnonzero(shared_b)
    # In the text, a token comes after all of its side and after the other side's groups before it.
    place_a = np.arange(len(a)) + np.concatenate([[0], at_b + 1])[np.cumsum(shared_a) - shared_a]
    place_b = np.arange(len(b)) + at_a[np.cumsum(shared_b) - shared_b] + 1
    ids = np.empty(len(a) + len(b), np.int64)
    after = np.full(len(ids), ord(","), np.uint8)
    ids[place_a], ids[place_b] = a, b
    after[place_a[at_a]], after[place_b[at_b]] = ord("|"), ord(";")
    text, used = _DIGITS[ids], _USED[ids]
    text[:, -1] = after
    return at_a, at_b, text[used], np.cumsum(used.sum(1))[place_b[at_b]]


@dataclass
class PairCounts:
    """For every possible pair: its links in the corpus, and whether no other partner of its B token has more."""

    counts: np.ndarray
    best: np.ndarray


def aligned_texts(texts: DataFrame, bytes_path: str, pieces_path: str, pairs: np.ndarray) -> DataFrame:
    """Encode and align each row's `text`.

    Returns `name` and `times` as they are, the numbers of tokens and groups, the groups' digest, and `links`: the place of
    every link among `pairs` (little-endian 32-bit). No token is empty, so each group has exactly one link: its last tokens.
    """
    shared = texts.sparkSession.sparkContext.broadcast(pairs)  # fixed by the two vocabularies

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, known = two_tokenizers(bytes_path, pieces_path), shared.value
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_TEXTS):
                part = batch.slice(first, SLICE_TEXTS)
                sides = list(zip(*tokens.encode(part.column("text").to_pylist()), strict=True))
                counts = [np.array([len(ids) for ids in side]) for side in sides]
                a, b = (np.concatenate(side) for side in sides)
                rows = np.zeros((len(part), 2), np.int64)  # groups, and characters of their text
                digests, links = [""] * len(part), np.zeros(0, "<i4")
                if len(a):
                    ends = np.cumsum(tokens.sizes_a[a]), np.cumsum(tokens.sizes_b[b])
                    at_a, at_b, spelled, group_ends = align(a, b, *ends)
                    links = np.searchsorted(known, a[at_a] << 32 | b[at_b]).astype("<i4")
                    rows[:, 0] = np.searchsorted(at_a, np.cumsum(counts[0]))
                    rows[:, 1] = np.append(0, group_ends)[rows[:, 0]]
                    begins = np.concatenate([[[0, 0]], rows[:-1]])
                    for i in np.flatnonzero(counts[0]):
                        digests[i] = hashlib.sha256(spelled[begins[i, 1] : rows[i, 1] - 1]).hexdigest()
                offsets = np.append(0, rows[:, 0])
                groups = pa.array(np.diff(offsets))
                packed = [links[i:j].tobytes() for i, j in zip(offsets, offsets[1:], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("name"), part.column("times"), pa.array(counts[0]), pa.array(counts[1]), groups,
                     pa.array(digests), pa.array(packed, pa.binary())],
                    names=["name", "times", "n_a", "n_b", "n_groups", "groups_sha256", "links"],
                )

    schema = "name binary, times long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary"
    return texts.select("name", "times", "text").mapInArrow(encode, schema)


def count_pairs(aligned: DataFrame, pairs: np.ndarray) -> PairCounts:
    """Links of each pair over all texts, a text that occurs `times` times counting as often."""
    size = len(pairs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for links, times in zip(batch.column("links"), batch.column("times").to_pylist(), strict=True):
                np.add.at(total, np.frombuffer(links.as_buffer(), "<i4"), times)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], names=["pair", "links"])

    sums = aligned.select("times", "links").mapInArrow(count, "pair long, links long").groupBy("pair").agg(F.sum("links"))
    counts = np.zeros(size, np.int64)
    found = sums.toPandas().to_numpy(np.int64)  # at most one row for each possible pair
    counts[found[:, 0]] = found[:, 1]
    b = pairs & 0xFFFFFFFF
    highest = np.zeros(int(b.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, b, counts)
    return PairCounts(counts, counts == highest[b])


def aligned_tokens(docs: DataFrame, bytes_path: str, pieces_path: str) -> DataFrame:
    """Alignment of two tokenizers on every whole text.

    Takes `doc_id` and `text`; returns one row per input row: `doc_id`, `n_a` and `n_b` (tokens), `n_groups` (shortest runs of
    both that cover the same bytes), `n_links` (pairs of tokens that end together), `n_best` (links to the most frequent
    partner of their B token, ties included), `count_sum` (the corpus-wide counts of all links, added up) and `groups_sha256`
    (hex digest of the groups as text, ids in decimal: `a1,a2|b1;a3|b2,b3`).

    Null and empty texts, and texts that either tokenizer would change, have no tokens: zeros and an empty digest. Repeated
    rows and ids are all returned, and count as often as they occur. Other columns are ignored.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    distinct = rows.where("text != ''").groupBy("text").agg(F.count("*").alias("times"))
    named = distinct.select(F.unhex(F.sha2("text", 256)).alias("name"), "times", "text")
    pairs = possible_pairs(two_tokenizers(bytes_path, pieces_path))
    aligned = stored(aligned_texts(named, bytes_path, pieces_path, pairs), "alignment")
    shared = docs.sparkSession.sparkContext.broadcast(count_pairs(aligned, pairs))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            links = [np.frombuffer(v.as_buffer(), "<i4") for v in batch.column("links")]
            sums = [pa.array([int(values[at].sum()) for at in links], pa.int64()) for values in (known.best, known.counts)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *sums], names=[*batch.schema.names[:-1], "n_best", "count_sum"])

    schema = "name binary, n_a long, n_b long, n_groups long, groups_sha256 string, n_best long, count_sum long"
    measures = aligned.select("name", "n_a", "n_b", "n_groups", "groups_sha256", "links").mapInArrow(measure, schema)
    measures = measures.withColumn("n_links", F.col("n_groups"))
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    found = rows.select("doc_id", F.unhex(F.sha2("text", 256)).alias("name")).join(measures, "name", "left")
    return found.select(
        "doc_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers],
        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"),
    )

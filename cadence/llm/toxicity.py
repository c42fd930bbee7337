"""Toxicity scores: vectors of character n-grams, averaged over short passages, feed a linear softmax.

A word is known by its pieces, so a misspelling or a new ending shares most of its vectors with words seen in training. One
insult in a long text would vanish in an average over all of it. So the text is scored passage by passage, and its worst
passage decides. Training follows the same rule: only whole texts carry a label, and in each turn the passages that look
worst so far stand for their text. Vectors and softmax are trained together in numpy on a bounded sample of labelled texts.

The softmax is linear in the averages, so each n-gram's vector shrinks to one number once training ends. Scoring then takes one
table lookup per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM_BYTES = (4, 5, 6)  # a blank at either end counts, so word beginnings and endings differ from their middles
PLACES = 1 << 18  # vectors; n-grams are hashed onto them
VECTOR = 12
PASSAGE_WORDS = 3
SAMPLE_PER_LABEL = 1_500  # toxic texts to learn from, and twice as many others
SAMPLE_CHARS = 4_000  # of each training text, from a hashed place on
TURNS = 16
SLICE_BYTES = 500_000  # text scored at once

_BLANK = np.ones(256, bool)  # bytes between words: all ASCII but letters and digits
_BLANK[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += np.uint32(32)
_LOWER[_BLANK] = 32


class Grams:
    """The n-grams of the texts data[offsets[i]:offsets[i + 1]], in passages of :data:`PASSAGE_WORDS` words.

    `first` is each text's first passage; `of_size` gives the place of every n-gram of one length and its passage.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.solid = ~_BLANK[data]
        fresh = self.solid.copy()
        fresh[1:] &= ~self.solid[:-1]
        heads = offsets[:-1][offsets[:-1] < len(data)]
        fresh[heads] = self.solid[heads]
        words = np.cumsum(fresh, dtype=np.int32)
        before = np.concatenate([[0], words])[offsets]
        count = np.maximum(-(-np.diff(before) // PASSAGE_WORDS), 1)
        self.first = np.cumsum(count) - count
        self.total = int(count.sum())
        # A blank belongs to the word before it; only n-grams' second bytes are asked, and these lie in words.
        sizes = np.diff(offsets)
        shift = np.repeat(self.first * PASSAGE_WORDS - before[:-1] - 1, sizes).astype(np.int32)
        self.passage = (words + shift) // PASSAGE_WORDS
        self.text = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        self.codes = _LOWER[data]
        self.blanks = np.concatenate([[0], np.cumsum(~self.solid, dtype=np.int32)])

    def of_size(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        n = max(len(self.codes) - size + 1, 0)
        within = self.blanks[size - 1 : size - 1 + n] == self.blanks[1 : n + 1]
        at = np.flatnonzero(within & (self.text[:n] == self.text[size - 1 : size - 1 + n]))
        mixed = np.full(len(at), size, np.uint32)
        for k in range(size):
            mixed = (mixed ^ self.codes[at + k]) * np.uint32(0x9E3779B1)
            mixed ^= mixed >> np.uint32(15)
        return (mixed & np.uint32(PLACES - 1)).astype(np.int32), self.passage[at + 1]


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]], ends - ends[0]


@dataclass
class ToxicityModel:
    """What each n-gram adds to a passage's log odds, and the log odds of a passage without any."""

    gains: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """The chance that each text's worst passage is toxic."""
        grams = Grams(*_bytes(texts))
        total, count = np.zeros(grams.total), np.full(grams.total, 1e-9)
        for size in GRAM_BYTES:
            places, passage = grams.of_size(size)
            total += np.bincount(passage, self.gains[places], grams.total)
            count += np.bincount(passage, minlength=grams.total)
        odds = np.maximum.reduceat(total / count, grams.first) + self.bias
        return 1 / (1 + np.exp(-odds.clip(-50, 50)))


@dataclass
class Passages:
    """Passages of training texts: the n-grams' `places` in a row, where each passage's end, and its text's number."""

    places: np.ndarray
    ends: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Passages:
        places, sizes, text = [], [], []
        for first in range(0, len(texts), 100):  # few at once, as their sorting takes much room
            grams = Grams(*_bytes(texts.slice(first, 100)))
            found = [grams.of_size(size) for size in GRAM_BYTES]
            passage = np.concatenate([p for _, p in found])
            places.append(np.concatenate([p for p, _ in found])[np.argsort(passage, kind="stable")])
            sizes.append(np.bincount(passage, minlength=grams.total))
            text.append(first + np.repeat(np.arange(len(grams.first)), np.diff(np.append(grams.first, grams.total))))
        sizes, text = np.concatenate(sizes), np.concatenate(text)
        return cls(np.concatenate(places), np.cumsum(sizes)[sizes > 0], text[sizes > 0])


def train(texts: pa.Array, toxic: np.ndarray, turns: int = TURNS, seed: int = 3) -> ToxicityModel:
    """Fit vectors and softmax together; each weight's steps shrink with its past gradients.

    With labels of one kind only, every text gets a score near that label; without any, 0.
    """
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel(np.zeros(PLACES, np.float32), 50.0 if len(toxic) and toxic[0] else -50.0)
    every = Passages.of(texts)
    begins = np.concatenate([[0], every.ends[:-1]])
    sizes = every.ends - begins
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (PLACES, VECTOR)).astype(np.float32)
    dense, bias = rng.normal(0, 0.3, (VECTOR, 2)).astype(np.float32), np.zeros(2, np.float32)
    past = [np.full(w.shape, 1e-4, np.float32) for w in (vectors, dense, bias)]

    def move(weights: np.ndarray, past: np.ndarray, where, slope: np.ndarray) -> None:
        past[where] += slope * slope
        weights[where] -= 0.15 * slope / np.sqrt(past[where])

    for turn in range(turns):
        if turn < 2:  # nothing is known yet: any passage may stand for its text
            chosen = rng.permutation(len(sizes))[: 8 * len(texts)]
        else:
            gains = vectors @ (dense[:, 1] - dense[:, 0])
            order = np.lexsort((-np.add.reduceat(gains[every.places], begins) / sizes, every.text))
            heads = np.searchsorted(every.text, every.text)  # `order` keeps each text's passages in their range
            # The worst passage of a toxic text, the three worst of any other.
            chosen = rng.permutation(order[np.arange(len(order)) - heads < np.where(toxic[every.text] == 1, 1, 3)])
        for batch in np.array_split(chosen, max(1, len(chosen) // 64)):
            count = sizes[batch]
            at = np.cumsum(count) - count
            places = every.places[np.repeat(begins[batch] - at, count) + np.arange(count.sum())]
            mean = np.add.reduceat(vectors[places], at) / count[:, None]
            odds = mean @ dense + bias
            error = np.exp(odds - odds.max(1, keepdims=True))
            error /= error.sum(1, keepdims=True)
            error[np.arange(len(batch)), toxic[every.text[batch]]] -= 1
            error /= len(batch)
            back = ((error @ dense.T) / count[:, None]).astype(np.float32)
            move(dense, past[1], slice(None), mean.T @ error)
            move(bias, past[2], slice(None), error.sum(0))
            order = np.argsort(places, kind="stable")
            sorted_places = places[order]
            first = np.flatnonzero(np.diff(sorted_places, prepend=-1))
            slope = np.add.reduceat(back[np.repeat(np.arange(len(batch)), count)[order]], first)
            move(vectors, past[0], sorted_places[first], slope)
    return ToxicityModel(vectors @ (dense[:, 1] - dense[:, 0]), float(bias[1] - bias[0]))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> DataFrame:
    """About `per_label` toxic texts and twice as many others: `text` (at most :data:`SAMPLE_CHARS` of it), `toxic` and a hash `h`.

    Ids are drawn by their hash among all labelled ones, so the sample doesn't depend on partitions. Equal texts with equal
    labels count once. Labels other than 0 and 1, and those of no document, are not used.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1) and doc_id is not null")
    counts = {r["toxic"]: r["n"] for r in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    share = F.lit(0.0)
    for label, n in counts.items():
        share = F.when(F.col("toxic") == label, per_label * (2 - label) / n).otherwise(share)
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(10**9)) / 10**9 < share).distinct()
    # `drawn` holds about three times `per_label` ids, whatever the input.
    texts = docs.select("doc_id", "text").where("length(text) > 0").join(F.broadcast(drawn), "doc_id")
    h = F.xxhash64("text")
    begin = F.pmod(h, F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(1))).cast("int") + 1
    return texts.select(F.substr("text", begin, F.lit(SAMPLE_CHARS)).alias("text"), "toxic", h.alias("h")).distinct()


def train_toxicity_model(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Learn from `text` of `docs` and `toxic` (0 or 1) of `labels`, matched on `doc_id`."""
    rows = labelled_sample(docs, labels, per_label).toPandas().sort_values(["h", "toxic"])
    return train(pa.array(rows["text"], pa.string()), rows["toxic"].to_numpy(np.int64))


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The toxicity of every whole text.

    Takes `doc_id` and `text`; returns one row per input row, repeated rows too: `doc_id` and `score` (0 to 1). Null and
    empty texts and texts without letters get the score of a passage that holds nothing known. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one number for each of a fixed number of places

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(batch.column("size").to_numpy())
            first = 0
            while first < batch.num_rows:
                before = sizes[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, "right")))
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(shared.value.score(part.column("text")))], names=["doc_id", "score"]
                )
                first = last

    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("size"))
    return texts.mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")

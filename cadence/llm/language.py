"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of a text's UTF-8 bytes, the strongest answer of each filter
in a window is kept, and a softmax layer turns these answers into languages. All windows of a text vote. The network is
trained in numpy on a bounded sample of labelled documents.

A filter's answer is a sum over neighbouring byte pairs, so its weights are held as one table per pair position; a table
lookup replaces the products of an ordinary convolution.

The network always prefers some language, also for texts in none that it knows. So each language keeps the three-byte
sequences that its sample holds; a text in which too few of them occur doesn't fit its language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.batches import use_small_batches

UNDETERMINED = "und"
WINDOW_BYTES = 256
FILTERS = 16  # of each width
WIDTHS = (2, 4)  # bytes; one table for each pair of bytes
SLICE_TEXTS = 500  # texts whose windows are built at once
SAMPLE_PER_LANGUAGE = 800
SAMPLE_IN_ALL = 256 * SAMPLE_PER_LANGUAGE  # with more languages than that, each gives fewer texts
SEEN = 3  # times that a sequence occurs in the sample of its language
PLACES = 1 << 17  # for sequences, of each language
FIT = 0.85  # of the share that all but a hundredth of a language's held-out texts reach
MIN_JUDGED = 50  # held-out texts of a language; with fewer, every text with letters fits it
BENEFIT = 20  # sequences that every text has for its language, so that a few odd ones don't decide on a short text

_PAD = 127


def _byte_classes() -> np.ndarray:
    """128 classes: lower-cased ASCII, digits and control characters merged, other bytes by their low six bits."""
    classes = np.arange(256)
    classes[65:91] += 32
    classes[48:58] = 48
    classes[:33] = 32
    low = np.arange(64)
    free = np.concatenate([np.arange(32), np.arange(49, 58), np.arange(65, 88)])  # classes that ASCII leaves unused
    classes[128:192] = free[low]
    classes[192:256] = free[low]
    classes[127] = 32
    return classes.astype(np.int32)


_CLASSES = _byte_classes()
_LETTERS = np.isin(np.arange(128), np.concatenate([_CLASSES[97:123], _CLASSES[128:]])).astype(np.int8)
_LETTERS[48] = -2  # digits: numbers and codes stand in texts of any language


def letter_sequences(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place for every three bytes in a row, and whether at least two of them belong to letters and none is a digit."""
    letters = _LETTERS[windows]
    counted = (letters[:, :-2] + letters[:, 1:-1] + letters[:, 2:] >= 2) & (windows[:, 2:] != _PAD)
    return windows[:, :-2] << 10 ^ windows[:, 1:-1] << 5 ^ windows[:, 2:], counted


@dataclass
class ByteNetwork:
    """Weights: `tables[t][pair, filter]` for the pair positions of all widths, `dense[filter, language]`, `bias`.

    `known[language]` has a bit for each place of a sequence, `least[language]` the share of known ones that fits.
    """

    languages: list[str]
    tables: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray
    known: np.ndarray
    least: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], seed: int = 7) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        tables = [rng.normal(0, 0.1, (128 * 128, FILTERS)).astype(np.float32) for w in WIDTHS for _ in range(w // 2)]
        for table in tables:
            table[_PAD::128] = table[_PAD * 128 :] = -1.0  # padding is never the strongest answer of a trained filter
        features = FILTERS * len(WIDTHS)
        dense, bias = rng.normal(0, 0.1, (features, len(languages))), np.zeros(len(languages))
        return cls(languages, tables, dense, bias, np.zeros((len(languages), PLACES // 8), np.uint8), bias.copy())

    def pairs(self, windows: np.ndarray) -> np.ndarray:
        return windows[:, :-1] * 128 + windows[:, 1:]

    def answers(self, pairs: np.ndarray) -> Iterator[np.ndarray]:
        """For each width, every filter's answer at every place: [window, place, filter]."""
        first = 0
        for width in WIDTHS:
            steps = width // 2
            places = pairs.shape[1] - width + 2
            total = self.tables[first][pairs[:, :places]]
            for k in range(1, steps):
                total += self.tables[first + k][pairs[:, 2 * k : 2 * k + places]]
            first += steps
            yield total

    def languages_of(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.dense + self.bias
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Probability of each language for each window."""
        out = []
        for first in range(0, len(windows), 64):  # few enough for the answers to stay in the processor's cache
            pooled = [a.max(1) for a in self.answers(self.pairs(windows[first : first + 64]))]
            out.append(self.languages_of(np.concatenate(pooled, 1)))
        return np.concatenate(out) if out else np.zeros((0, len(self.languages)))

    def train(self, windows: np.ndarray, labels: np.ndarray, rounds: int = 12, batch: int = 64, seed: int = 7) -> None:
        """Stochastic gradient steps, each weight's steps shrinking with its past gradients."""
        rng = np.random.default_rng(seed)
        weights = [*self.tables, self.dense, self.bias]
        past = [np.full(w.shape, 1e-3, np.float32) for w in weights]
        for _ in range(rounds):
            order = rng.permutation(len(windows))
            for first in range(0, len(order), batch):
                rows = order[first : first + batch]
                pairs = self.pairs(windows[rows])
                places, pooled = [], []
                for answer in self.answers(pairs):
                    best = answer.argmax(1)
                    places.append(best)
                    pooled.append(np.take_along_axis(answer, best[:, None], 1)[:, 0])
                pooled = np.concatenate(pooled, 1)
                error = self.languages_of(pooled)
                error[np.arange(len(rows)), labels[rows]] -= 1
                error /= len(rows)
                back = error @ self.dense.T
                self._step(self.dense, past[-2], slice(None), pooled.T @ error)
                self._step(self.bias, past[-1], slice(None), error.sum(0))
                table = 0
                for i, width in enumerate(WIDTHS):
                    part = back[:, i * FILTERS : (i + 1) * FILTERS]
                    for k in range(width // 2):
                        at = np.take_along_axis(pairs, places[i] + 2 * k, 1) * FILTERS + np.arange(FILTERS)
                        where, group = np.unique(at, return_inverse=True)
                        slope = np.bincount(group.ravel(), part.ravel(), len(where))
                        self._step(self.tables[table].reshape(-1), past[table].reshape(-1), where, slope)
                        table += 1

    def surplus(self, windows: np.ndarray, languages: np.ndarray) -> np.ndarray:
        """How many more known sequences each window has than it needs to fit the language given for it."""
        places, counted = letter_sequences(windows)
        known = self.known[languages[:, None], places >> 3] >> (places & 7) & counted
        return known.sum(1) - self.least[languages] * counted.sum(1)

    def learn_sequences(self, windows: np.ndarray, labels: np.ndarray) -> None:
        """Keep each language's sequences; every second window is held out first, to find which share of them fits."""

        def keep(windows: np.ndarray, labels: np.ndarray) -> None:
            for language in range(len(self.languages)):
                places, counted = letter_sequences(windows[labels == language])
                seen = np.bincount(places[counted], minlength=PLACES) >= SEEN
                self.known[language] = np.packbits(seen, bitorder="little")

        keep(windows[::2], labels[::2])
        held_out, theirs = windows[1::2], labels[1::2]
        total = letter_sequences(held_out)[1].sum(1)
        known = self.surplus(held_out, self.predict(held_out).argmax(1))
        share = (known + BENEFIT) / (total + BENEFIT)
        for language in np.flatnonzero(np.bincount(theirs, minlength=len(self.languages)) >= MIN_JUDGED):
            self.least[language] = FIT * np.quantile(share[theirs == language], 0.01)
        keep(windows, labels)

    @staticmethod
    def _step(weights: np.ndarray, past: np.ndarray, where, slope: np.ndarray, rate: float = 0.1) -> None:
        past[where] += slope * slope
        weights[where] -= rate * slope / np.sqrt(past[where])


def text_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts as classes in rows of `WINDOW_BYTES`, and each text's number of rows (at least one)."""
    texts = texts.cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    sizes = np.diff(ends)
    rows = np.maximum(-(-sizes // WINDOW_BYTES), 1)
    out = np.full(int(rows.sum()) * WINDOW_BYTES, _PAD, np.int32)
    shift = (np.cumsum(rows) - rows) * WINDOW_BYTES - (ends[:-1] - ends[0])
    out[np.arange(len(data)) + np.repeat(shift, sizes)] = _CLASSES[data]
    return out.reshape(-1, WINDOW_BYTES), rows


def labelled_pieces(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> tuple[list[str], DataFrame]:
    """All languages of a table with `text` and `lang`, and pieces of about `per_language` texts of each.

    Rows without text or `lang` are left out, as are those labelled `und`. Texts are chosen by their hash, so the pieces are the same whatever the
    partitions; copies of a text count once. The piece of a text (`lang`, `piece`, `h`) begins at a hashed place.
    """
    labelled = labelled.select("text", "lang").where(F.expr("length(text) > 0") & (F.col("lang") != UNDETERMINED))
    hashed = F.xxhash64("text")
    counts = labelled.groupBy("lang").agg(F.approx_count_distinct(hashed).alias("texts")).collect()
    each = min(per_language, max(SAMPLE_IN_ALL // max(len(counts), 1), 1))
    shares = labelled.sparkSession.createDataFrame(
        [(r["lang"], each / r["texts"]) for r in counts], "share_lang string, share double"
    )
    begin = F.pmod(hashed, F.greatest(F.length("text") - WINDOW_BYTES, F.lit(1))).cast("int") + 1
    draw = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(10**12)) / 10**12
    chosen = labelled.join(F.broadcast(shares), (F.col("lang") == F.col("share_lang")) & (draw < F.col("share")))
    pieces = chosen.select("lang", F.substr("text", begin, F.lit(WINDOW_BYTES)).alias("piece"), hashed.alias("h"))
    return sorted(r["lang"] for r in counts), pieces.distinct()


def train_language_model(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> ByteNetwork:
    """Fit the network on `text` and `lang` of about `per_language` documents of each language, however rare it is."""
    languages, sample = labelled_pieces(labelled, per_language)
    if not languages:
        return ByteNetwork.fresh([UNDETERMINED])
    rows = sample.toPandas().sort_values(["h", "lang"])
    rng = np.random.default_rng(5)
    # A third of the pieces are cut short, as short documents are.
    pieces = [p if rng.random() < 0.67 else p[: int(rng.integers(8, 128))] for p in rows["piece"]]
    windows, per_text = text_windows(pa.array([p.encode()[:WINDOW_BYTES] for p in pieces], pa.binary()))
    network = ByteNetwork.fresh(languages)
    labels = np.searchsorted(languages, rows["lang"].to_numpy(str))
    network.train(windows, labels)
    network.learn_sequences(windows, labels)
    return network


def detect_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """The most likely language of every whole text.

    Takes `doc_id` and `text`; returns one row per input row: `doc_id`, `lang_pred`, `score`, the windows' mean
    probability of that language, and `fits`, whether the text resembles the languages found in its windows. A null text
    or one without a letter is `und` with score 0 and doesn't fit. If no language was learned, every text is `und`, and
    those with letters fit.
    """

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_TEXTS):
                part = batch.slice(first, SLICE_TEXTS)
                windows, rows = text_windows(part.column("text"))
                each, begin = network.predict(windows), np.cumsum(rows) - rows
                mean = np.add.reduceat(each, begin) / rows[:, None]
                best = mean.argmax(1)
                surplus = np.add.reduceat(network.surplus(windows, each.argmax(1)), begin)
                fits = surplus + BENEFIT * (1 - network.least[best]) >= 0
                lettered = np.array(part.column("lettered"), bool)
                names = np.where(lettered, np.array(network.languages, object)[best], UNDETERMINED)
                score = np.where(lettered, mean[np.arange(len(best)), best], 0.0)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names, pa.string()), pa.array(np.clip(score, 0, 1)), pa.array(fits & lettered)],
                    names=["doc_id", "lang_pred", "score", "fits"],
                )

    use_small_batches(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), text.rlike(r"\p{L}").alias("lettered"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(detect, f"doc_id {kind}, lang_pred string, score double, fits boolean")

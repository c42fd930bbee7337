"""Near duplicates: all documents whose sets of word shingles overlap enough, found by adaptive multi-match prefixes.

Two similar sets agree on most of their first elements in any shared order. So each document offers only a prefix of its
shingles, in hash order, and only documents that share offered shingles are compared. Frequent shingles would make that
costly. A table of counters, filled from all documents, tells which those are; documents skip them and offer further
rare ones instead. The more candidates a document's prefix is expected to bring, the longer it gets, and the more offered
shingles a partner must share before the two full sets are compared.

Documents made up mostly of frequent shingles - copies of one text with small changes - run out of rare ones. They also
offer their least frequent other shingles. Everyone who offers such a shingle is compared with its most typical document
first, and only those unlike it with each other. So a crowd of near copies costs one comparison each, not all pairs.

The smaller one of two similar documents shares even more of its shingles than the larger one. So pages that have most of
their text from one template, but not quite that much, need to share rare shingles too, and aren't compared just for the
template.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.batches import use_small_batches
from cadence.llm.components import connected
from cadence.llm.shingles import shingle_sets
from cadence.llm.stored import stored

SHINGLE_WORDS = 5
PERCENT = 75
CELLS = 1 << 22  # counters of shingle frequency
CHUNK = 1 << 12  # counters that travel together
SENT_CHUNKS = 1 << 7  # in one batch
PAIRED_DOCS = 24  # documents of one offered shingle that are paired directly; more of them meet at a hub
BLOCK_DOCS = 2_000 # documents compared all with all in one task
FILTER_BITS = 1 << 25


@dataclass(frozen=True)
class Frequencies:
    """Counters of all documents' shingles by hash cell. A cell far above the average holds a frequent shingle."""

    counts: np.ndarray

    @property
    def common(self) -> float:
        mean = float(self.counts.mean())
        return mean + 3 * mean**0.5 + 6

    def of(self, shingles: np.ndarray) -> np.ndarray:
        return self.counts[(shingles >> np.uint64(20)).astype(np.int64) % len(self.counts)]


def shingle_frequencies(docs: DataFrame, width: int, cells: int = CELLS) -> Frequencies:
    """Count every document's distinct shingles in `cells` counters: one fixed-size table for any input."""
    chunk = min(CHUNK, cells)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, np.uint32)
        for batch in batches:
            for shingles in shingle_sets(batch.column(0), width):
                np.add.at(total, (shingles >> np.uint64(20)).astype(np.int64) % cells, 1)
        parts = total.reshape(-1, chunk)
        for first in range(0, len(parts), SENT_CHUNKS):
            yield packed({i: parts[i] for i in range(first, min(first + SENT_CHUNKS, len(parts))) if parts[i].any()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for place, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                sums[place] = sums.get(place, 0) + np.frombuffer(counts, "<u4").astype(np.int64)
        yield packed(sums)

    def packed(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
        values = [np.minimum(p, 2**32 - 1).astype("<u4").tobytes() for p in parts.values()]
        return pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int32()), pa.array(values, pa.binary())], ["place", "counts"])

    schema = "place int, counts binary"
    sums = docs.select("text").mapInArrow(count, schema).repartition("place").mapInArrow(add, schema)
    out = np.zeros((cells // chunk, chunk), "<u4")
    for place, counts in sums.toLocalIterator():
        out[place] = np.frombuffer(counts, "<u4")
    return Frequencies(out.reshape(-1))


def offers(shingles: np.ndarray, counts: np.ndarray, common: float, percent: int) -> tuple[int, bool, np.ndarray, np.ndarray]:
    """What a document offers: how many offered shingles a partner must share, whether it is made up of frequent shingles,
    the rare ones and the frequent ones.

    Similar documents share all but (size - least overlap) of their shingles. With `need` more rare shingles offered
    than that, at least `need` shared ones are among them. A document without enough rare shingles offers all it has
    (`need` 0) and, up to the length of an ordinary prefix, its least frequent others. If the rare ones are too few even for
    the smaller one of two similar documents, they may share frequent shingles alone.
    """
    size = len(shingles)
    prefix = size - -(-percent * size // 100) + 1
    rare = shingles[counts <= common]
    expected = counts[counts <= common][:prefix].sum() / max(common, 1)
    need = 1 + int(size * min(0.15, 0.01 * np.log2(2 + expected)))
    if len(rare) >= prefix + need - 1:
        return need, False, rare[: prefix + need - 1], shingles[:0]
    often = counts > common
    order = np.lexsort((shingles[often], counts[often]))[: max(0, prefix - len(rare))]
    return 0, len(rare) <= size - -(-2 * percent * size // (100 + percent)), rare, shingles[often][order]


def _offered(docs: DataFrame, frequencies: Frequencies, width: int, percent: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(frequencies)  # a table of fixed size

    def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        common = known.common
        for batch in batches:
            rows = []
            for shingles in shingle_sets(batch.column("text"), width):
                need, usual, rare, often = offers(shingles, known.of(shingles), common, percent)
                name = hashlib.md5(shingles.tobytes()).digest() if len(shingles) else None
                rows.append((len(shingles), name, need, usual, rare.view(np.int64), often.view(np.int64)))
            size, name, need, usual, rare, often = zip(*rows, strict=True) if rows else [()] * 6
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(name, pa.binary()), pa.array(need, pa.int32()),
                 pa.array(usual, pa.bool_()), pa.array(rare, longs), pa.array(often, longs)],
                names=["doc_id", "size", "name", "need", "usual", "rare", "often"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        offer, "doc_id long, size long, name binary, need int, usual boolean, rare array<long>, often array<long>"
    )


def _rare_offers(offered: DataFrame) -> DataFrame:
    """A row for each document and rare shingle it offers, with the number of documents that do (`times`, at least 2)."""
    rows = offered.select("doc_id", "size", "need", F.explode("rare").alias("shingle"))
    times = F.count("*").over(Window.partitionBy("shingle")).cast("int")
    return stored(rows.withColumn("times", times).where("times > 1"), "near-copies-offers")


def _least_need(*sides: str) -> Column:
    """How many offers two documents must share; those that offer all their rare shingles (0) don't ask for any number."""
    return F.coalesce(F.least(*[F.when(F.col(c) > 0, F.col(c)) for c in sides]), F.lit(1))


def _meetings(left: DataFrame, right: DataFrame, percent: int) -> DataFrame:
    """A row (`a` < `b`, `need`) for every shingle that documents of both tables offer, if their sizes allow a link."""
    sides = [t.select("shingle", *[F.col(c).alias(f"{c}_{s}") for c in t.columns if c != "shingle"]) for t, s in ((left, "a"), (right, "b"))]
    alike = 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")
    met = sides[0].join(sides[1], "shingle").where(alike & (F.col("doc_id_a") != F.col("doc_id_b")))
    # Where both tables hold both documents, the pair counts once.
    met = met.where((F.col("doc_id_a") < F.col("doc_id_b")) | ~F.coalesce("both_b", F.lit(False)))
    return met.select(F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b"),
                      _least_need("need_a", "need_b").alias("need"))


def _enough(meetings: DataFrame) -> DataFrame:
    """Pairs that share enough offers."""
    pairs = meetings.groupBy("a", "b").agg(F.count("*").alias("shared"), F.first("need").alias("need"))
    return pairs.where("shared >= need").select("a", "b")


def _with_hubs(many: DataFrame) -> DataFrame:
    """Offers of shingles with many documents, and the one that the others are compared with first (`hub`)."""
    # Documents that offer all their rare shingles come first.
    hubs = many.groupBy("shingle").agg(F.min(F.struct("need", "doc_id", "size")).alias("h"))
    return many.join(hubs.select("shingle", F.col("h.doc_id").alias("hub"), F.col("h.need").alias("hub_need")), "shingle")


def _crowds(offered: DataFrame) -> DataFrame:
    """`doc_id`, `hub` and `usual`: documents that offer a frequent shingle, and that shingle's most typical document.

    Two documents can share frequent shingles alone only if the smaller one is made up of them (`usual`), so shingles that no
    such document offers are left out.
    """
    rare_share = F.size("rare") / F.col("size")
    rows = offered.where("size(often) > 0").select(
        "doc_id", "usual", F.struct(~F.col("usual"), rare_share, "doc_id").alias("order"), F.explode("often").alias("shingle")
    )
    hubs = rows.groupBy("shingle").agg(F.min("order").alias("first"), F.max("usual").alias("any_usual")).where("any_usual")
    rows = rows.join(hubs.select("shingle", F.col("first.doc_id").alias("hub")), "shingle")
    return rows.select("doc_id", "hub", "usual").where("doc_id != hub").distinct()


def _ends(pairs: DataFrame) -> DataFrame:
    """The documents of both columns."""
    return pairs.select(F.explode(F.array(*pairs.columns)).alias("doc_id"))


def _sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """`doc_id` and `shingles` of at least the wanted documents.

    A bitmap of fixed size lets each task skip the texts of nearly all others, so no text is shuffled.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)) + 1  # buckets of 32768 values count from one
    bits = wanted.toDF("doc_id").select(place.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
    bitmap = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for bucket, part in bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit"))).toLocalIterator():
        bitmap[bucket - 1] = np.frombuffer(part, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            bucket, bit = (batch.column(c).to_numpy() for c in ("bucket", "bit"))
            batch = batch.filter(pa.array((known[bucket - 1, bit // 8] >> (bit % 8)) & 1 == 1))
            sets = [s.tobytes() for s in shingle_sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    rows = docs.where("doc_id is not null").select(
        "doc_id", "text", F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit")
    )
    return rows.mapInArrow(build, "doc_id long, shingles binary")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (`a`, `b`) whose full sets are similar enough."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"set_{side}")), side)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                left, right = (np.frombuffer(s.as_buffer(), np.uint64) for s in (left, right))
                both = np.concatenate([left, right])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.select("a", "b", "set_a", "set_b").mapInArrow(compare, "a long, b long")


def link_blocks(odd: pd.DataFrame, crowd: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between `odd` documents and a crowd's that connect the same documents as all their links do.

    Sets become rows of a 0/1 matrix over the shingles that occur more than once, so one product counts all overlaps.
    A document that is already connected through earlier links gets no further one.
    """
    if not len(odd) or not len(crowd):
        return pd.DataFrame({"a": pd.Series(dtype="int64"), "b": pd.Series(dtype="int64")})
    sides = [[np.frombuffer(s, np.uint64) for s in side["shingles"]] for side in (odd, crowd)]
    known, times = np.unique(np.concatenate([s for side in sides for s in side]), return_counts=True)
    known = known[times > 1]
    sizes = [np.array([len(s) for s in side]) for side in sides]
    step = max(1, 8_000_000 // (len(known) + 1))

    def matrix(sets: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(sets), len(known) + 1), np.float32)
        for row, shingles in enumerate(sets):
            at = np.searchsorted(known, shingles)
            at = at[at < len(known)]
            out[row, at[np.isin(known[at], shingles)]] = 1
        return out

    links: list[tuple[int, int]] = []
    ids = [side["doc_id"].to_numpy() for side in (odd, crowd)]
    group = np.arange(len(crowd))  # of crowd documents connected so far
    for i in range(0, len(odd), step):
        left = matrix(sides[0][i : i + step])
        for j in range(0, len(crowd), step):
            shared = left @ matrix(sides[1][j : j + step]).T
            union = sizes[0][i : i + step, None] + sizes[1][None, j : j + step] - shared
            alike = 100 * shared >= percent * union
            alike &= ids[0][i : i + step, None] != ids[1][None, j : j + step]
            for row in np.flatnonzero(alike.any(1)):
                columns = j + np.flatnonzero(alike[row])
                groups, first = np.unique(group[columns], return_index=True)
                links += [(ids[0][i + row], b) for b in ids[1][columns[first]]]
                if len(groups) > 1:
                    group[np.isin(group, groups)] = groups[0]
    return pd.DataFrame(np.array(links, np.int64).reshape(-1, 2), columns=["a", "b"])


def _crowd_links(crowds: DataFrame, stars: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links of documents unlike their crowd's hub with everyone in the crowd, block by block.

    Of two documents, at least one must be made up of frequent shingles.
    """
    odd = crowds.join(stars.select(F.col("a").alias("doc_id"), F.col("b").alias("hub")), ["doc_id", "hub"], "left_anti")
    odd = stored(odd, "near-copies-odd")
    counts = [side.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias(n)) for side, n in ((odd, "n_odd"), (crowds, "n_all"))]
    blocks = counts[0].join(counts[1], "hub")
    number = [F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int") for n in ("n_odd", "n_all")]
    every = [F.explode(F.sequence(F.lit(0), F.col(n) - 1)) for n in ("n_odd", "n_all")]
    left = odd.join(blocks, "hub").select("hub", "doc_id", "usual", number[0].alias("i"), every[1].alias("j"))
    right = crowds.join(blocks, "hub").select("hub", "doc_id", "usual", every[0].alias("i"), number[1].alias("j"))
    key = ["hub", "i", "j"]

    def link(odd_rows: pd.DataFrame, all_rows: pd.DataFrame) -> pd.DataFrame:
        usual = odd_rows["usual"].astype(bool)
        found = link_blocks(odd_rows[usual], all_rows, percent)
        return pd.concat([found, link_blocks(odd_rows[~usual], all_rows[all_rows["usual"].astype(bool)], percent)])

    left, right = (side.join(sets, "doc_id") for side in (left, right))
    right = right.toDF(*right.columns)  # new column identities, as both sides hold the same tables
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(link, "a long, b long")


def near_copies(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT, cells: int = CELLS, paired_docs: int = PAIRED_DOCS
) -> DataFrame:
    """Groups of documents connected by similar texts.

    Takes `doc_id` (an integer) and `text`; returns one row per input row: `doc_id`, `n_shingles` and `component_id`,
    the smallest `doc_id` reachable by links. Two documents link when `percent` of their distinct shingles are shared.
    Null, empty and blank texts have no shingles and no links. Rows that repeat a `doc_id` are one document with several
    texts. Rows without `doc_id` take no part and have no component.
    """
    use_small_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    offered = stored(_offered(docs, shingle_frequencies(docs, width, cells), width, percent), "near-copies-offered")
    # Documents with equal sets are one class, named by its smallest id; only that one looks for partners.
    classes = offered.where("size > 0 and doc_id is not null").groupBy("name").agg(F.min("doc_id").alias("class"))
    classes = stored(classes, "near-copies-classes")
    heads = classes.select("name", F.col("class").alias("doc_id"))

    def first_of_class(rows: DataFrame) -> DataFrame:
        return rows.join(heads, ["name", "doc_id"], "left_semi").dropDuplicates(["doc_id", "name"])

    rare = _rare_offers(first_of_class(offered.drop("often")))
    crowds = stored(_crowds(first_of_class(offered.where("size(often) > 0"))), "near-copies-crowds")
    # Where many documents offer a rare shingle, they may be copies of each other. One document of theirs is compared with
    # the others first; only for those unlike it, all meetings are counted.
    many = stored(_with_hubs(rare.where(F.col("times") > paired_docs)), "near-copies-many")
    close = many.where("doc_id != hub").groupBy(F.col("doc_id").alias("a"), F.col("hub").alias("b")).agg(
        F.count("*").alias("shared"), F.first(_least_need("need", "hub_need")).alias("need")
    )
    close = stored(close.where("2 * shared >= need").select("a", "b"), "near-copies-close")
    wanted = _ends(close).union(_ends(crowds.select("doc_id", "hub")))
    sets = stored(_sets(docs, wanted, width).dropDuplicates(["doc_id", "shingles"]), "near-copies-sets")
    links = stored(_linked(close, sets, percent), "near-copies-stars")
    alike = links.toDF("doc_id", "hub").withColumn("alike", F.lit(True))
    many = many.join(alike, ["doc_id", "hub"], "left").withColumn("both", F.col("alike").isNull() & (F.col("doc_id") != F.col("hub")))
    few = rare.where(F.col("times") <= paired_docs).select("shingle", "doc_id", "size", "need", F.lit(True).alias("both"))
    many = many.select("shingle", "doc_id", "size", "need", "both")
    met = _meetings(few, few, percent).union(_meetings(many.where("both"), many, percent))
    pairs = stored(_enough(met), "near-copies-pairs")
    paired = stored(_sets(docs, _ends(pairs), width).dropDuplicates(["doc_id", "shingles"]), "near-copies-sets")
    links = links.union(_linked(pairs, paired, percent))
    if not crowds.isEmpty():
        stars = stored(_linked(crowds.select("doc_id", "hub").toDF("a", "b"), sets, percent), "near-copies-stars")
        links = links.union(stars).union(_crowd_links(crowds, stars, sets, percent))
    same = offered.where("size > 0 and doc_id is not null").join(classes, "name").select("doc_id", "class")
    components = connected(links.union(same.where("doc_id != class")))
    found = offered.select("doc_id", F.col("size").alias("n_shingles")).join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))

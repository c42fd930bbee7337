"""Approximate nearest neighbours by cross-polytope hashing.

Random signs and fast Hadamard transforms rotate unit vectors; each vector belongs to the signed axis it is nearest to.
Every table has its own rotation. A query looks into its few nearest axes of every table, and all vectors found there
are ranked by their exact inner product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TABLES = 24
PROBES = 6
ROTATIONS = 3  # sign flips and transforms in a row; three behave like a random rotation
BLOCK_ROWS = 16_384


def _hadamard(rows: np.ndarray) -> np.ndarray:
    size, step = rows.shape[1], 1
    while step < size:
        pairs = rows.reshape(len(rows), -1, 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(rows), size)
        step *= 2
    return rows


def axis_closeness(vectors: np.ndarray, table: int) -> np.ndarray:
    """How near each vector is to every signed axis of a table: [vector, axis]."""
    size = max(1 << (vectors.shape[1] - 1).bit_length(), 8)
    rng = np.random.default_rng([41, table])
    turned = np.zeros((len(vectors), size), np.float32)
    turned[:, : vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for _ in range(ROTATIONS):
        turned = _hadamard(turned * rng.choice(np.float32([-1, 1]), size)) / np.float32(np.sqrt(size))
    return np.concatenate([turned, -turned], 1)


def _matrix(vectors: pd.Series, size: int) -> np.ndarray:
    out = np.zeros((len(vectors), size))
    for row, vector in enumerate(vectors):
        out[row, : len(vector)] = vector
    return out


def search_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int, tables: int, probes: int) -> pd.DataFrame:
    """The `k` best of the rows that each query's probed axes hold; all rows are ranked if those are under `k`."""
    out: list[tuple[np.ndarray, ...]] = []
    if len(queries) and len(rows):
        size = int(max(queries["vector"].map(len).max(), rows["vector"].map(len).max()))
        wanted, held = _matrix(queries["vector"], size), _matrix(rows["vector"], size)
        ids, asking = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        members = []  # of each table: row numbers by axis
        for table in range(tables):
            closeness = axis_closeness(held, table)
            axis = closeness.argmax(1)
            order = np.argsort(axis, kind="stable")
            members.append(np.split(order, np.searchsorted(axis[order], np.arange(1, closeness.shape[1]))))
        probed = [np.argpartition(-axis_closeness(wanted, t), probes - 1, 1)[:, :probes] for t in range(tables)]
        for query in range(len(queries)):
            near = np.zeros(len(rows), bool)
            for held_by, axes in zip(members, probed, strict=True):
                for a in axes[query]:
                    near[held_by[a]] = True
            found = np.flatnonzero(near & (ids != asking[query]))
            if len(found) < k:
                found = np.flatnonzero(ids != asking[query])
            score = held[found] @ wanted[query]
            best = np.lexsort((ids[found], -score))[:k]
            out.append((np.full(len(best), asking[query]), ids[found[best]], score[best]))
    columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [[], [], []]
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))


def nearest_neighbours(
    queries: DataFrame, rows: DataFrame, k: int = 20, tables: int = TABLES, probes: int = PROBES, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """The `k` rows with the largest inner products found for each query.

    Takes `vec_id` and `embedding` of both sides; returns `query_id`, `rank` (from 1), `vec_id` and `score`, ties to the
    smaller `vec_id`. A row never answers a query of its own id. Vectors that are null, zero or hold a null or
    non-finite number take no part; shorter vectors count as padded with zeros; rows that repeat an id count once.

    Rows and queries are dealt into blocks of about `block_rows`, and each pair of blocks is one task's work, so a crowd
    of similar vectors never meets in one task and memory stays bounded.
    """

    def usable(vectors: DataFrame) -> DataFrame:
        numbers = F.transform("embedding", lambda x: x.cast("double"))
        out = vectors.select("vec_id", numbers.alias("vector")).where("vec_id is not null")
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return out.where(finite & F.exists("vector", lambda x: x != 0)).groupBy("vec_id").agg(F.max("vector").alias("vector"))

    asked, held = usable(queries), usable(rows)
    blocks = [max(1, -(-side.count() // block_rows)) for side in (asked, held)]
    place = [F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int") for n in blocks]
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in blocks]
    asked = asked.select(place[0].alias("query_block"), every[1].alias("row_block"), "vec_id", "vector")
    held = held.select(every[0].alias("query_block"), place[1].alias("row_block"), "vec_id", "vector")

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return search_block(left, right, k, tables, probes)

    pair = ["query_block", "row_block"]
    found = asked.groupBy(*pair).cogroup(held.groupBy(*pair)).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

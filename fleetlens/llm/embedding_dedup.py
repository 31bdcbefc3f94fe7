"""Near duplicates among embeddings, by counting collisions on one-dimensional projections.

Identical vectors are first merged into one with a weight, so a much copied vector costs one. The others meet in
cells: in each of several tables, vectors with the same signs on a few random directions. Within a cell the
vectors are sorted on many random directions. Around every vector lies a window on each, and a pair whose
windows meet often enough is compared exactly, in double precision.

The width of the windows, the count and the number of tables follow from the wanted recall for a pair exactly at
the threshold; closer pairs are found more surely. Cells larger than ``BLOCK`` vectors are dealt to several
tasks as pairs of blocks, so no task grows with the input and no pair is left out. Links are counted where they
are found; pairs never leave the task.

Defined results: vectors that are NULL, empty or zero, or that hold NULL or non-finite values, link with nothing.
Vectors of different lengths never link. Repeated rows are identical vectors and link with each other.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.components import components
from fleetlens.llm.frames import staged

BLOCK, CELL = 2000, 256
DIRECTIONS = 16


def _unit(vector: list[float] | None) -> np.ndarray | None:
    if not vector or None in vector:
        return None
    v = np.array(vector, np.float64)
    top = np.abs(v).max()
    if not np.isfinite(top) or top == 0:
        return None
    v = v / top + 0.0  # no overflow in the squares, and no negative zeros
    return v / np.sqrt(v @ v)


def _rows(vectors: DataFrame) -> DataFrame:
    """id, row number ``at``, and for vectors that can link a digest and the unit vector."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = TaskContext.get().partitionId() << 40
        for batch in batches:
            units = [_unit(v) for v in batch.column("embedding").to_pylist()]
            data = [None if u is None else u.tobytes() for u in units]
            keys = [None if d is None else hashlib.blake2b(d, digest_size=16).digest() for d in data]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(range(at, at + len(data)), pa.int64()),
                 pa.array(keys, pa.binary()), pa.array(data, pa.binary())], names=["vec_id", "at", "same", "unit"])
            at += len(data)

    return staged(vectors.select("vec_id", "embedding").mapInArrow(
        read, "vec_id long, at long, same binary, unit binary"), "unit-vectors")


def least_collisions(recall: float, chance: float, n: int = DIRECTIONS) -> int:
    """The highest count that a pair with this ``chance`` per direction reaches with probability ``recall``."""
    missed = 0.0
    for k in range(n + 1):
        missed += math.comb(n, k) * chance**k * (1 - chance) ** (n - k)
        if missed > 1 - recall:
            return k
    return n


def tables_needed(signs: int, similarity: float, recall: float) -> int:
    """Tables in which a pair with this cosine shares all signs at least once with probability ``recall``."""
    together = (1 - math.acos(min(1.0, similarity)) / math.pi) ** signs
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - together))) if together < 1 else 1


def _directions(seed: int, n: int, size: int) -> np.ndarray:
    return np.random.default_rng([seed, size]).standard_normal((size, n))


def collisions(left: np.ndarray, right: np.ndarray, width: float) -> np.ndarray:
    """For each row of ``left``, how often each row of ``right`` lies in its window (one column a direction)."""
    counts = np.zeros((len(left), len(right)), np.int16)
    for a, b in zip(left.T, right.T):
        order = np.argsort(b)
        edge = np.zeros((len(a), len(b) + 1), np.int8)
        rows = np.arange(len(a))
        edge[rows, np.searchsorted(b[order], a - width, "left")] += 1
        edge[rows, np.searchsorted(b[order], a + width, "right")] -= 1
        counts[:, order] += np.cumsum(edge[:, :-1], 1, dtype=np.int8)
    return counts


def _labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that each of ``n`` reaches over the links a - b."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        following = label.copy()
        np.minimum.at(following, a, low)
        np.minimum.at(following, b, low)
        following = following[following]
        if (following == label).all():
            return label
        label = following


def near_duplicates(vectors: DataFrame, similarity: float = 0.95, recall: float = 0.999) -> DataFrame:
    """For every row of ``vectors`` (vec_id, embedding): ``n_links``, ``component_id`` and ``kept``."""
    rows = _rows(vectors)
    distinct = staged(rows.where("same is not null").groupBy("same").agg(
        F.min("at").alias("node"), F.count("*").alias("copies"), F.min("vec_id").alias("least"),
        F.min("unit").alias("unit")), "distinct-vectors")
    signs = max(4, round(math.log2(max(1, distinct.count()) / CELL)))
    tables = tables_needed(signs, similarity, recall)
    # On a random direction the difference of two unit vectors is normal, with their distance as deviation.
    width = 2 * math.sqrt(2 * (1 - similarity))
    least = least_collisions(recall, math.erf(2 / math.sqrt(2)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for d in batch.column("unit").to_pylist():
                v = np.frombuffer(d, np.float64)
                bits = (v @ _cached(1, signs * tables, len(v)) > 0).reshape(tables, signs)
                keys.append((bits @ (1 << np.arange(signs)) * 100_003 + len(v)).tolist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.list_(pa.int64()))],
                                             names=[*batch.schema.names, "cells"])

    cells = distinct.select("node", "copies", "unit").mapInArrow(
        deal, "node long, copies long, unit binary, cells array<long>").select(
        "*", F.posexplode("cells").alias("table", "cell"))
    large = cells.groupBy("table", "cell").count().where(F.col("count") > BLOCK)
    parts = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1)).cast("long")
    own = F.pmod(F.xxhash64("node"), F.col("parts"))
    cells = cells.join(large, ["table", "cell"], "left").withColumn("parts", parts).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).select(
        "table", "cell", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own",
        "node", "copies", "unit", "cells")

    def compare(group: pa.Table) -> pa.Table:
        table, first, second = (group.column(c)[0].as_py() for c in ("table", "i", "j"))
        node, copies, own = (group.column(c).to_numpy() for c in ("node", "copies", "own"))
        units = np.frombuffer(b"".join(group.column("unit").to_pylist()), np.float64).reshape(len(node), -1)
        keys = np.array(group.column("cells").to_pylist())
        shadow = units @ _cached(2, DIRECTIONS, units.shape[1])
        left, right = np.flatnonzero(own == first), np.flatnonzero(own == second)
        found_a, found_b = [], []
        for at in range(0, len(left), 500):
            some = left[at:at + 500]
            a, b = np.nonzero(collisions(shadow[some], shadow[right], width) >= least)
            a, b = some[a], right[b]
            if first == second:
                a, b = a[a < b], b[a < b]
            for k in range(0, len(a), 50_000):
                x, y = a[k:k + 50_000], b[k:k + 50_000]
                close = np.einsum("ij,ij->i", units[x], units[y]) >= similarity
                found_a.append(x[close])
                found_b.append(y[close])
        a, b = np.concatenate([[], *found_a]).astype(int), np.concatenate([[], *found_b]).astype(int)
        label = _labels(len(node), a, b)
        # A pair counts in the first table that brings it together.
        new = (keys[a] == keys[b]).argmax(1) == table if len(a) else np.zeros(0, bool)
        links = np.bincount(a[new], copies[b[new]], len(node)) + np.bincount(b[new], copies[a[new]], len(node))
        linked = np.union1d(a, b)
        return pa.table({"node": node[linked], "root": node[label[linked]], "links": links[linked].astype(np.int64)})

    found = staged(cells.groupBy("table", "cell", "i", "j").applyInArrow(compare, "node long, root long, links long"),
                   "vector-links")
    reached = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = distinct.select("same", "node", "copies", "least").join(links, "node", "left").join(reached, "node", "left")
    known = known.withColumn("component", F.coalesce("component", "node"))
    names = known.groupBy("component").agg(F.min("least").alias("component_id"))
    known = known.join(names, "component").select(
        "same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "same").join(known, "same", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


_made: dict[tuple[int, int, int], np.ndarray] = {}


def _cached(seed: int, n: int, size: int) -> np.ndarray:
    if (seed, n, size) not in _made:
        _made[seed, n, size] = _directions(seed, n, size)
    return _made[seed, n, size]


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.95 or more."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
